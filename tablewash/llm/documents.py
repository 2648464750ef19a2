"""Row keys and ordering shared by the operators that compare documents.

Documents are ordered by integer id, nulls last. Ids should be mostly unique, but duplicates are
allowed: results are joined back on the id and a hash of the text, so every input row gets its own
result, and rows with the same id and text get the same one.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, total

DOC_KEY_COLUMNS = ["rank", "variant"]

_MAX_RANK = 2**63 - 1


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the key columns: ``rank`` for document order, and ``variant``, a text hash that breaks ties."""
    rank = F.coalesce(column(id_column).cast("bigint"), F.lit(_MAX_RANK))
    return [
        rank.alias("rank"),
        F.xxhash64(column(text_column).cast("string")).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the document key and ``text`` columns."""
    return docs.select(
        *document_key(id_column, text_column),
        column(text_column).cast("string").alias("text")
    )


def sum_text_bytes() -> Column:
    """Return an aggregate expression for the total size of the ``text`` column in bytes."""
    return total(F.octet_length("text"))


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    id_column: str,
    text_column: str,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join results to the documents and add or replace columns derived from them.

    ``derive_columns`` receives the result as a struct, which is null for unmatched documents.
    ``results`` must have the key columns and at most one row per key. It is the build side of a
    shuffle hash join, so the texts are shuffled but not sorted.
    """
    result_column = unique_column_name(docs, "finding")
    result_structs = results.select(
        F.struct(*results.columns).alias(result_column)
    ).hint("shuffle_hash")
    join_condition = [
        key == F.col(result_column)[field]
        for field, key in zip(DOC_KEY_COLUMNS, document_key(id_column, text_column))
    ]
    return (
        docs.join(result_structs, join_condition, "left")
        .withColumns(dict(derive_columns(F.col(result_column))))
        .drop(result_column)
    )


def with_struct_fields(
    df: DataFrame, struct: Column, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten a struct into columns, optionally renamed by ``aliases``, replacing columns of the same name."""
    struct_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_column, struct)
    fields = {
        (aliases or {}).get(field, field): F.col(struct_column)[field]
        for field in struct_df.schema[struct_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(struct_column)


def rewrite_texts(
    docs: DataFrame,
    rewrite: Callable[[DataFrame], DataFrame],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply an operator and keep only its text changes. Its metrics never add or overwrite a column."""
    struct_column = unique_column_name(docs, "others")
    passthrough = F.struct(
        *(column(name) for name in docs.columns if name != text_column)
    ).alias(struct_column)
    rewritten = rewrite(
        docs.select(column(id_column), column(text_column), passthrough)
    )
    return rewritten.select(
        *(
            (
                column(name)
                if name == text_column
                else F.col(struct_column)[name].alias(name)
            )
            for name in docs.columns
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
