"""Unify and clean many files that each have their own header, rules and statistics.

In addition to the ``files`` and ``rules`` described in :mod:`tablewash.plans.headers`, the functions take
``rows``: a unique ``row_id``, the ``file_id``, and the string array ``cells`` in header order.

Each header is resolved once into cell positions, which are joined to the file's rows. The work is
then partitioned by row and by value, never by file, so one huge file is distributed across the cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, safe_divide
from tablewash.functions.dates import parse_date
from tablewash.functions.names import standardize_header
from tablewash.functions.numbers import decimal_sort_key, is_plain_decimal
from tablewash.operators.frequencies import occurrences_where, at_most_frequent
from tablewash.operators.medians import lower_medians
from tablewash.operators.skew import lookup_join
from tablewash.plans.headers import with_office_rules
from tablewash.sources.scratch import materialize

_FILE_COLUMN_KEYS = ["file_id", "position"]


def unify_files(files: DataFrame, rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Combine all rows into one table with a string column for each standardized name.

    A cell is null if its file has no such column. ``unmapped_cells`` counts the row's values that are left out.
    """
    headers_df = files.select(
        "file_id", "office", standardize_header(F.col("headers")).alias("names")
    )
    positions = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in names)
    )
    layouts_df = headers_df.select("file_id", "office", positions.alias("_positions"))
    mapped_cols = (
        F.get("cells", F.col("_positions")[index]).alias(name)
        for index, name in enumerate(names)
    )
    unified_df = lookup_join(rows, layouts_df, ["file_id"]).select(
        "row_id",
        "file_id",
        "office",
        *mapped_cols,
        _count_non_null_cells(F.col("cells")).alias("unmapped_cells"),
    )
    return unified_df.withColumn(
        "unmapped_cells",
        F.col("unmapped_cells") - _count_non_null_cells(F.array(*map(column, names))),
    )


@dataclass(frozen=True)
class FileCleaning:
    """The result of :func:`clean_files`, from which both the cleaned cells and the audit are derived.

    Attributes:
        raw_rows: The unmodified input rows.
        layouts: Per file, whether it is ``rejected``, and the positions that each kind of rule applies to.
        trace: The deduplicated rows of the accepted files, with parsed dates and a ``kept`` flag.
    """

    raw_rows: DataFrame
    layouts: DataFrame
    trace: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per retained cell: ``row_id``, ``column_name``, ``file_id`` and ``cell`` after imputation."""
        counts_df = self._value_counts()
        numeric_df = counts_df.filter(
            F.col("by_median") & is_plain_decimal(F.col("value"))
        )
        sortable_df = numeric_df.withColumns(
            {"value": decimal_sort_key(F.col("value")), "value_text": F.col("value")}
        )
        medians_df = lower_medians(
            sortable_df.drop("by_median", "by_mode"), _FILE_COLUMN_KEYS
        )
        modes_df = (
            counts_df.filter("by_mode")
            .groupBy(*_FILE_COLUMN_KEYS)
            .agg(at_most_frequent("value").alias("value_text"))
        )

        def build_column_spec(position: Column) -> Column:
            fill_value = F.coalesce(
                *(
                    F.col(source)[position]
                    for source in ("constants", "median_at", "mode_at")
                )
            )
            name = F.col("names")[position]
            return F.struct(
                position.alias("position"),
                name.alias("column_name"),
                fill_value.alias("fill"),
            )

        column_specs_df = (
            self.layouts.join(
                _map_by_position(medians_df, "median_at"), "file_id", "left"
            )
            .join(_map_by_position(modes_df, "mode_at"), "file_id", "left")
            .select(
                "file_id", F.transform("retained", build_column_spec).alias("outputs")
            )
        )
        imputed_cell = F.coalesce(F.col("cells")[F.col("position")], "fill")
        return (
            lookup_join(
                self.trace.filter("kept").select("row_id", "file_id", "cells"),
                column_specs_df,
                ["file_id"],
            )
            .select("row_id", "file_id", "cells", F.inline("outputs"))
            .select("row_id", "column_name", "file_id", imputed_cell.alias("cell"))
        )

    def audit(self) -> DataFrame:
        """Return one row per file with its dimensions, its ``status``, and its removal and imputation counts."""
        row_counts_df = self.raw_rows.groupBy("file_id").agg(
            F.count("*").alias("initial_rows")
        )
        stats_df = self.trace.groupBy("file_id").agg(
            F.sum("date_errors").alias("date_errors"),
            F.count_if(~F.col("kept")).alias("null_drops"),
            F.count_if("kept").alias("final_rows"),
            F.sum(F.when(F.col("kept"), _count_nulls_at("with_constant"))).alias(
                "constant_fills"
            ),
        )
        metrics = {
            "duplicates_removed": F.col("initial_rows")
            - F.col("null_drops")
            - F.col("final_rows"),
            "date_errors": F.col("date_errors"),
            "null_drops": F.col("null_drops"),
            "cells_filled": F.col("constant_fills") + F.col("statistic_fills"),
            "final_rows": F.col("final_rows"),
            "final_columns": F.size("retained"),
            "retention_rate": safe_divide(100 * F.col("final_rows"), "initial_rows"),
        }
        return (
            self.layouts.join(row_counts_df, "file_id", "left")
            .join(stats_df, "file_id", "left")
            .join(self._statistic_fills(), "file_id", "left")
            .fillna(0)
            .select(
                "file_id",
                "office",
                "initial_rows",
                F.col("width").alias("initial_columns"),
                F.when(F.col("rejected"), "rejected")
                .otherwise("cleaned")
                .alias("status"),
                *(
                    F.when(~F.col("rejected"), metric).alias(name)
                    for name, metric in metrics.items()
                ),
            )
        )

    def _statistic_fills(self) -> DataFrame:
        """Count the nulls imputed with a median or mode per file. Checks that a median exists without computing it."""
        has_median = F.bool_or(F.col("by_median") & is_plain_decimal(F.col("value")))
        has_mode = F.bool_or("by_mode") & at_most_frequent("value").isNotNull()
        return (
            self._value_counts()
            .groupBy(*_FILE_COLUMN_KEYS)
            .agg(
                F.when(
                    has_median | has_mode, occurrences_where(F.isnull("value"))
                ).alias("filled")
            )
            .groupBy("file_id")
            .agg(F.sum("filled").alias("statistic_fills"))
        )

    def _value_counts(self) -> DataFrame:
        """Return value counts over the retained rows for each file column that has a median or mode rule."""
        position = F.col("position")
        return (
            self.trace.filter("kept")
            .withColumn("position", F.explode(F.array_union("medians", "modes")))
            .groupBy(
                *_FILE_COLUMN_KEYS,
                F.array_contains("medians", position).alias("by_median"),
                F.array_contains("modes", position).alias("by_mode"),
                F.col("cells")[position].alias("value"),
            )
            .agg(F.count("*").alias("occurrences"))
        )


def clean_files(files: DataFrame, rows: DataFrame, rules: DataFrame) -> FileCleaning:
    """Clean each file independently using its office's rules, with the same steps as for a single table.

    A file that is missing a rule column is rejected without affecting the others. Rows are padded or
    truncated to the header length, and deduplication keeps the lowest ``row_id``. All cells remain
    strings: dates become ``yyyy-MM-dd``, and medians are computed over the cells that are plain decimals.
    """
    layouts_df = materialize(_build_layouts(files, rules), "file-layouts")
    position_cols = ["dates", "required", "with_constant", "medians", "modes"]
    accepted_df = layouts_df.filter(~F.col("rejected")).select(
        "file_id", "width", *position_cols
    )
    padding = F.array_repeat(F.lit(None).cast("string"), "width")
    deduped_df = (
        lookup_join(rows, accepted_df, ["file_id"])
        .groupBy(
            "file_id",
            *position_cols,
            F.slice(F.concat("cells", padding), 1, "width").alias("raw_cells"),
        )
        .agg(F.min("row_id").alias("row_id"))
    )

    def parse_if_date(cell: Column, position: Column) -> Column:
        return F.when(
            F.array_contains("dates", position), parse_date(cell).cast("string")
        ).otherwise(cell)

    trace_df = deduped_df.withColumn(
        "cells", F.transform("raw_cells", parse_if_date)
    ).withColumns(
        {
            "date_errors": _count_non_null_cells(F.col("raw_cells"))
            - _count_non_null_cells(F.col("cells")),
            "kept": _count_nulls_at("required") == 0,
        }
    )
    return FileCleaning(
        rows,
        layouts_df,
        materialize(trace_df.drop("raw_cells", "dates", "required"), "file-rows"),
    )


def _build_layouts(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve each file's rules to cell positions. Drops override all other rules; constants override other fills."""

    def filter_positions(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            "retained", lambda position: predicate(F.col("column_rules")[position])
        )

    def get_retained_position(rule: Column, position: Column) -> Column:
        return F.when(~rule["dropped"].eqNullSafe(True), position)

    return (
        with_office_rules(files, rules)
        .withColumn(
            "column_rules",
            F.transform("headers", lambda raw_name: F.col("rules")[raw_name]),
        )
        .withColumn(
            "retained",
            F.array_compact(F.transform("column_rules", get_retained_position)),
        )
        .select(
            "file_id",
            "office",
            (F.size("missing") > 0).alias("rejected"),
            F.size("headers").alias("width"),
            standardize_header(F.col("headers")).alias("names"),
            F.col("column_rules.constant").alias("constants"),
            "retained",
            filter_positions(lambda rule: rule["date"]).alias("dates"),
            filter_positions(lambda rule: rule["required"]).alias("required"),
            filter_positions(lambda rule: rule["constant"].isNotNull()).alias(
                "with_constant"
            ),
            filter_positions(
                lambda rule: rule["median"] & rule["constant"].isNull()
            ).alias("medians"),
            filter_positions(
                lambda rule: rule["mode"] & rule["constant"].isNull()
            ).alias("modes"),
        )
    )


def _map_by_position(df: DataFrame, output_col: str) -> DataFrame:
    """Build a map from position to ``value_text`` for each file, with at most one entry per header."""
    entries = F.collect_list(F.struct("position", "value_text"))
    return df.groupBy("file_id").agg(F.map_from_entries(entries).alias(output_col))


def _count_non_null_cells(cells: Column) -> Column:
    return F.size(F.array_compact(cells))


def _count_nulls_at(positions_col: str) -> Column:
    return F.size(
        F.filter(positions_col, lambda position: F.col("cells")[position].isNull())
    )
