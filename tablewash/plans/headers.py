"""Standardize headers, find missing columns and detect schema drift across many files.

The functions take these tables:

* ``files``: a unique ``file_id``, the source ``office``, ``received_at`` and the array ``headers``.
* ``rules``: a unique ``rule_id``, ``office``, ``rule_kind``, the column's ``raw_name`` and ``fill_value``.
  The ``rule_kind`` values match the keys of a rule file.

Headers are processed as data rather than as schemas, so the number of Spark jobs does not grow with the file count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.names import standardize_header
from tablewash.operators.skew import null_safe_join, with_previous_row


def standardized_headers(files: DataFrame) -> DataFrame:
    """Return one row per file and header: 1-based ``column_no``, ``raw_name`` and a ``clean_name`` unique per file."""
    names = F.arrays_zip(
        F.col("headers").alias("raw_name"),
        standardize_header(F.col("headers")).alias("clean_name"),
    )
    columns_df = files.select("file_id", F.posexplode(names).alias("position", "names"))
    return columns_df.select(
        "file_id", (F.col("position") + 1).alias("column_no"), "names.*"
    )


def with_office_rules(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rules``, a map from raw name to the office's rules, and ``missing``, the rule columns not in the header."""
    rule_kind = F.col("rule_kind")
    is_constant = (rule_kind == "impute_with_category") & F.isnotnull("fill_value")
    column_rules_df = rules.groupBy("office", "raw_name").agg(
        F.struct(
            F.count("*").alias("rule_count"),
            F.bool_or(rule_kind == "cols_to_drop").alias("dropped"),
            F.bool_or(rule_kind == "date_cols").alias("date"),
            F.bool_or(rule_kind == "drop_rows_if_null").alias("required"),
            F.min_by("fill_value", F.when(is_constant, F.col("rule_id"))).alias(
                "constant"
            ),
            F.bool_or(rule_kind == "impute_with_median").alias("median"),
            F.bool_or(rule_kind == "impute_with_mode").alias("mode"),
        ).alias("rule")
    )
    # Each office's map has one entry per rule column, so it is only about the size of a header.
    office_rules_df = column_rules_df.groupBy("office").agg(
        F.map_from_entries(F.collect_list(F.struct("raw_name", "rule"))).alias("rules")
    )
    missing = F.coalesce(F.array_except(F.map_keys("rules"), "headers"), F.array())
    # The rules do not grow with the data, so Spark broadcasts them and the join key needs no salting.
    return null_safe_join(files, office_rules_df, ["office"], "left").withColumn(
        "missing", missing
    )


def missing_columns(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``raw_name`` referenced by a file's rules but missing from its header, with its ``rule_count``."""
    missing_df = with_office_rules(files, rules).withColumn(
        "raw_name", F.explode("missing")
    )
    rule_count = F.col("rules")[F.col("raw_name")]["rule_count"]
    return missing_df.select(
        "file_id", "raw_name", "office", rule_count.alias("rule_count")
    )


def header_changes(files: DataFrame) -> DataFrame:
    """Return the columns that were ``added``, ``removed`` or ``respelled`` since the office's previous file.

    Columns are matched by standardized name, so reordering does not count as a change.
    """

    def map_raw_names(headers: Column) -> Column:
        return F.map_from_arrays(
            standardize_header(headers),
            F.transform(headers, lambda raw: F.coalesce(raw, F.lit(""))),
        )

    def pair_headers(_: Column, old: Column, new: Column) -> Column:
        return F.struct(old.alias("old_header"), new.alias("new_header"))

    headers_df = files.select("file_id", "office", "received_at", "headers")
    previous = F.col("previous.headers")
    current = F.col("headers")
    old = F.col("spelling.old_header")
    new = F.col("spelling.new_header")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("respelled")
    )
    return (
        with_previous_row(headers_df, ["office"], ["received_at", "file_id"])
        .filter(previous != current)
        .select(
            "file_id",
            F.col("previous.file_id").alias("previous_file_id"),
            F.explode(
                F.map_zip_with(
                    map_raw_names(previous), map_raw_names(current), pair_headers
                )
            ).alias("clean_name", "spelling"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "file_id",
            "clean_name",
            "previous_file_id",
            change_kind.alias("change_kind"),
            "spelling.*",
        )
    )
