"""Streaming deduplication and cleaning with precomputed fill values."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewash.functions.cells import row_digest
from tablewash.operators.columns import standardize_columns
from tablewash.operators.fills import Fill
from tablewash.plans.cleaning import clean_with_fills
from tablewash.rules import Rules

_DIGEST = "_digest"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    The state store holds a 32-byte digest per distinct row instead of the full row. Spark sends all
    duplicates of a row to one task, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[_DIGEST]), batch[_DIGEST]))

    # mapInArrow parses dots in column names as struct field access, so temporarily standardize the names.
    standardized_df = standardize_columns(df)
    hashed_df = standardized_df.withColumn(
        _DIGEST, row_digest(standardized_df.schema.fields)
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates([_DIGEST])
        .drop(_DIGEST)
        .toDF(*df.columns)
    )


def clean_stream(df: DataFrame, rules: Rules, fills: Iterable[Fill]) -> DataFrame:
    """Deduplicate a stream and apply the batch cleaning rules with precomputed fill values.

    Raises:
        RuleError: If the rules are incompatible with the schema. Raised before the stream starts.
    """
    return clean_with_fills(deduplicate_stream(df), rules, fills)
