"""Recover missing ids by matching rows to near-duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, count_true, quoted
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import Scratch, materialize


def recover_ids(df: DataFrame, id_column: str, max_differences: int = 2) -> DataFrame:
    """Match each distinct row with a null id to the nearest rows that have an id, by Hamming distance.

    For blocking, the non-id columns are split into ``max_differences + 1`` bands, and a match must agree on
    at least one full band. Band hashes are joined first; full rows are compared only for candidates that
    share a hash. Comparisons are null-safe, and NaN equals NaN. The input is scanned more than once.

    Returns:
        The non-id columns; the ``differing_cells`` of the best matches; their distinct id count as ``candidates``;
        the ``verdict`` (``recovered``, ``ambiguous`` or ``lost``); and ``recovered_id`` if the match is unique.
    """
    columns = [name for name in df.columns if name != id_column]
    has_id = column(id_column).isNotNull()
    cells = F.struct(*map(quoted, columns))
    band = _explode_band_hashes(columns, max_differences + 1).alias("band")
    orphans = df.filter(~has_id).drop(column(id_column)).distinct()
    orphans = materialize(
        orphans.withColumn("_orphan", F.monotonically_increasing_id()), "orphans"
    )
    reference_df = df.filter(has_id)

    with Scratch(df.sparkSession, "matches") as scratch:
        band_hashes = reference_df.select(quoted(id_column), band)
        matches = lookup_join(
            band_hashes,
            scratch.store(orphans.select(band).distinct()),
            ["band"],
            "left_semi",
        )
        matched_df = lookup_join(
            reference_df,
            scratch.store(matches.drop("band").distinct()),
            [id_column],
            "left_semi",
        )
        records = scratch.store(matched_df.distinct()).select(
            column(id_column).alias("id"), cells.alias("cells"), band
        )
        pairs = lookup_join(
            records,
            orphans.select("_orphan", cells.alias("orphan_cells"), band),
            ["band"],
        )
        distance = count_true(
            [
                ~F.col("cells")[name].eqNullSafe(F.col("orphan_cells")[name])
                for name in columns
            ]
        )
        candidates_by_distance = (
            pairs.select("_orphan", "id", distance.alias("differing_cells"))
            .filter(F.col("differing_cells") <= max_differences)
            .groupBy("_orphan", "differing_cells")
            .agg(F.count_distinct("id").alias("candidates"), F.min("id").alias("id"))
        )
        nearest = F.min(F.struct("differing_cells", "candidates", "id")).alias("_best")
        best_matches = materialize(
            candidates_by_distance.groupBy("_orphan").agg(nearest), "best-matches"
        )

    match_count = F.coalesce("_best.candidates", F.lit(0))
    return orphans.join(best_matches, "_orphan", "left").select(
        *map(quoted, columns),
        "_best.differing_cells",
        match_count.alias("candidates"),
        F.when(match_count == 0, "lost")
        .when(match_count == 1, "recovered")
        .otherwise("ambiguous")
        .alias("verdict"),
        F.when(match_count == 1, F.col("_best.id")).alias("recovered_id"),
    )


def _explode_band_hashes(columns: Sequence[str], num_bands: int) -> Column:
    """Explode into one hash per band. Adjacent columns tend to be correlated, so they are assigned round-robin."""
    return F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(i), *map(column, columns[i::num_bands]))
                for i in range(num_bands)
            )
        )
    )
