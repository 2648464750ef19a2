"""Standardize the spelling of manually entered categories and convert missing-value placeholders to null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.operators.frequencies import value_counts
from tablewash.operators.skew import find_hot_keys, lookup_join
from tablewash.sources.scratch import Scratch, materialize

# Common placeholders for missing values, in lowercase.
PLACEHOLDERS = ("", "na", "n/a", "nan", "none", "null", "-", "?")

_CELL_KEYS = ["_column", "_text"]


def standardize_spellings(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace case and whitespace variants in each given string column with their most frequent spelling.

    ASCII whitespace is collapsed to single spaces and trimmed. Ties go to the spelling that sorts first,
    and placeholders become null. ``cells_nulled`` and ``cells_respelled`` count each row's changes.

    Each distinct value is normalized once, and only the values that change are joined back.
    """
    normalized = F.trim(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", " "))
    with Scratch(df.sparkSession, "spellings") as scratch:
        freq_df = (
            value_counts(df, columns)
            .select("column_name", "value_text", "occurrences")
            .toDF(*_CELL_KEYS, "cells")
        )
        freq_df = scratch.store(
            freq_df.withColumns({"tidy": normalized, "folded": F.lower(normalized)})
        )
        mode_df = (
            freq_df.filter(~F.col("folded").isin(list(placeholders)))
            .groupBy("_column", "folded", "tidy")
            .agg(F.sum("cells").alias("cells"))
            .groupBy("_column", "folded")
            .agg(F.min(F.struct(-F.col("cells"), "tidy"))["tidy"].alias("_usual"))
        )
        diff_df = freq_df.join(mode_df, ["_column", "folded"], "left").filter(
            ~F.col("_text").eqNullSafe(F.col("_usual"))
        )
        lookup_df = materialize(
            diff_df.select(*_CELL_KEYS, "_usual", F.isnull("_usual").alias("_nulled")),
            "respellings",
        )
        hot_keys = find_hot_keys(freq_df, _CELL_KEYS, copies=F.col("cells"))

    df = df.withColumns({"cells_nulled": F.lit(0), "cells_respelled": F.lit(0)})
    for name in columns:
        keyed_df = df.withColumns({"_column": F.lit(name), "_text": column(name)})
        updates = {
            name: F.when(F.isnull("_nulled"), column(name)).otherwise(F.col("_usual")),
            "cells_nulled": F.col("cells_nulled")
            + F.col("_nulled").eqNullSafe(True).cast("int"),
            "cells_respelled": F.col("cells_respelled")
            + F.isnotnull("_usual").cast("int"),
        }
        df = (
            lookup_join(keyed_df, lookup_df, _CELL_KEYS, "left", hot=hot_keys)
            .withColumns(updates)
            .drop(*lookup_df.columns)
        )
    return df
