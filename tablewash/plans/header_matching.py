"""Fuzzy header matching: propose which unrecognized header corresponds to a file's missing rule column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import safe_divide
from tablewash.operators.skew import lookup_join
from tablewash.plans.headers import with_office_rules
from tablewash.sources.scratch import materialize

_HISTOGRAM_BUCKETS = 256


def propose_headers(
    files: DataFrame, rows: DataFrame, rules: DataFrame, min_score: float = 0.3
) -> DataFrame:
    """Return one row per file and missing ``raw_name``, with the proposed header or nulls if none matches.

    A header without a rule is a candidate if it equals the missing name after normalization, or if the
    office usually sends it *instead of* that column rather than alongside it. Its ``score`` is the mean
    of two similarity scores from 0 to 1:

    * ``name_score`` compares the letters and digits of the two names by edit distance.
    * ``content_score`` compares its values with that column's values in the office's other files.

    A name and a header are paired only if they are mutual best matches, so no header is proposed twice.
    """
    headers_df = with_office_rules(files, rules).select(
        "*", F.posexplode("headers").alias("position", "header")
    )
    flagged_df = headers_df.select(
        "file_id",
        "position",
        "office",
        "missing",
        F.coalesce("header", F.lit("")).alias("header"),
        F.col("rules")[F.col("header")].isNotNull().alias("has_rule"),
    )
    columns_df = materialize(
        flagged_df.join(_cell_histograms(rows), ["file_id", "position"], "left"),
        "file-columns",
    )
    unmatched_df = columns_df.filter(~F.col("has_rule")).withColumn(
        "raw_name", F.explode("missing")
    )
    pairs_df = _find_candidate_pairs(columns_df, unmatched_df)
    candidates_df = materialize(
        lookup_join(unmatched_df, pairs_df, pairs_df.columns), "candidates"
    )
    scored_df = (
        lookup_join(
            candidates_df,
            _baseline_histograms(columns_df),
            ["office", "raw_name"],
            "left",
        )
        .select(
            "file_id",
            "raw_name",
            (F.col("position") + 1).alias("column_no"),
            F.col("header").alias("proposed_header"),
            _name_similarity(F.col("raw_name"), F.col("header")).alias("name_score"),
            _cosine_similarity(F.col("histogram"), F.col("usual")).alias(
                "content_score"
            ),
        )
        .withColumn("score", (F.col("name_score") + F.col("content_score")) / 2)
        .filter(F.col("score") >= min_score)
    )
    order_by = [F.desc("score"), "raw_name", "column_no"]
    windows = (
        Window.partitionBy("file_id", key).orderBy(*order_by)
        for key in ("raw_name", "column_no")
    )
    ranks = [F.row_number().over(window) for window in windows]
    matches_df = (
        scored_df.withColumn("place", F.greatest(*ranks))
        .filter(F.col("place") == 1)
        .drop("place")
    )
    missing_df = with_office_rules(files, rules).select(
        "file_id", F.explode("missing").alias("raw_name"), "office"
    )
    return missing_df.join(matches_df, ["file_id", "raw_name"], "left")


def apply_header_proposals(files: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the files that have a proposal, with each proposed header renamed to the name used in the rules."""
    # A file's map has at most one entry per header.
    renames = F.map_from_entries(
        F.collect_list(F.struct("column_no", "raw_name"))
    ).alias("renames")
    renames_df = (
        proposals.filter(F.isnotnull("column_no")).groupBy("file_id").agg(renames)
    )
    headers = F.transform(
        "headers",
        lambda header, position: F.coalesce(F.col("renames")[position + 1], header),
    )
    return (
        files.join(renames_df, "file_id").withColumn("headers", headers).drop("renames")
    )


def _find_candidate_pairs(columns_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Pair each office's headers with rule columns that match when normalized or that most files with the header lack."""
    header_counts_df = columns_df.groupBy("office", "header").agg(
        F.count("*").alias("sent")
    )
    pair_counts_df = unmatched_df.groupBy("office", "header", "raw_name").agg(
        F.count("*").alias("instead")
    )
    is_candidate = (2 * F.col("instead") > F.col("sent")) | (
        _name_similarity(F.col("raw_name"), F.col("header")) == 1
    )
    return (
        pair_counts_df.join(header_counts_df, ["office", "header"])
        .filter(is_candidate)
        .drop("instead", "sent")
    )


def _cell_histograms(rows: DataFrame) -> DataFrame:
    """Build a histogram per file column from two hashed features: digit-masked text and character-class pattern."""
    masked = F.regexp_replace("cell", "[0-9]", "9")
    pattern = F.regexp_replace(
        F.regexp_replace(masked, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"
    )
    features = F.array(
        F.xxhash64(F.lit("words"), F.lower(masked)),
        F.xxhash64(F.lit("outline"), pattern),
    )
    cells_df = rows.select(
        "file_id", F.posexplode("cells").alias("position", "cell")
    ).filter(F.isnotnull("cell"))
    hashed_df = cells_df.select(
        "file_id", "position", F.explode(features).alias("trait")
    )
    buckets_df = hashed_df.withColumns(
        {"bucket": F.pmod("trait", _HISTOGRAM_BUCKETS), "cells": F.lit(1)}
    )
    return _build_histograms(buckets_df, ["file_id", "position"], "histogram")


def _baseline_histograms(columns_df: DataFrame) -> DataFrame:
    """Build a histogram per office and rule column, aggregated over all files that have the column."""
    buckets_df = columns_df.filter("has_rule").select(
        "office",
        F.col("header").alias("raw_name"),
        F.explode("histogram").alias("bucket", "cells"),
    )
    return _build_histograms(buckets_df, ["office", "raw_name"], "usual")


def _build_histograms(
    buckets_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Build a map from bucket to cell count for each key, with at most ``_HISTOGRAM_BUCKETS`` entries."""
    totals_df = buckets_df.groupBy(*keys, "bucket").agg(
        F.sum("cells").cast("double").alias("cells")
    )
    return totals_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "cells"))).alias(
            output_col
        )
    )


def _cosine_similarity(left: Column, right: Column) -> Column:
    def dot(first: Column, second: Column) -> Column:
        products = F.map_zip_with(first, second, lambda _, x, y: x * y)
        return F.aggregate(
            F.array_compact(F.map_values(products)), F.lit(0.0), lambda acc, x: acc + x
        )

    return safe_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _name_similarity(left: Column, right: Column) -> Column:
    left_norm, right_norm = (
        F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "") for name in (left, right)
    )
    max_length = F.greatest(F.length(left_norm), F.length(right_norm))
    return safe_divide(max_length - F.levenshtein(left_norm, right_norm), max_length)
