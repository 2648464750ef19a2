"""The audit report of a cleaning run: a few metrics per column, regardless of table size."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.cells import safe_divide
from tablewash.operators.fills import MEDIAN, Fill
from tablewash.sources.files import write_json
from tablewash.sources.memory import create_small_df

_DOCUMENT_SCHEMA = """
    data_dimensions struct<initial_rows bigint, final_rows bigint, initial_columns bigint, final_columns bigint>,
    column_dropping struct<columns_dropped array<string>, total_columns_dropped bigint>,
    null_handling struct<
        rows_dropped_by_null map<string, bigint>,
        imputation_summary map<string, struct<method string, imputation_value string, nulls_found bigint>>,
        total_rows_dropped bigint,
        total_imputations bigint
    >,
    duplicate_handling struct<duplicates_removed bigint, unique_rows_kept bigint>,
    date_conversion struct<
        columns_converted array<string>,
        details map<string, struct<successes bigint, errors bigint>>
    >
"""


@dataclass(frozen=True)
class DateCounts:
    """Parse successes and errors for a column's non-null values, after deduplication and before null filtering."""

    successes: int
    errors: int


@dataclass(frozen=True)
class CleaningReport:
    """Metrics on what a run removed, parsed and imputed. Columns appear under their standardized names."""

    initial_rows: int
    unique_rows: int
    initial_columns: int
    columns_dropped: Sequence[str]
    dates: Mapping[str, DateCounts]
    null_drops: Mapping[str, int]
    fills: Sequence[Fill]
    non_numbers: Mapping[str, int] = field(default_factory=dict)
    created_at: datetime = field(
        default_factory=lambda: datetime.now(UTC), compare=False
    )

    @property
    def duplicates_removed(self) -> int:
        """The number of rows removed by deduplication."""
        return self.initial_rows - self.unique_rows

    @property
    def final_rows(self) -> int:
        """The number of distinct rows that have every required value."""
        return self.unique_rows - sum(self.null_drops.values())

    @property
    def rows_removed(self) -> int:
        """The number of rows removed as duplicates or for nulls in required columns."""
        return self.initial_rows - self.final_rows

    @property
    def final_columns(self) -> int:
        """The number of columns remaining after the drop rules are applied."""
        return self.initial_columns - len(self.columns_dropped)

    @property
    def retention_rate(self) -> float:
        """The percentage of rows retained, or 0 for an empty table."""
        return 100 * self.final_rows / self.initial_rows if self.initial_rows else 0.0

    def to_document(self) -> dict[str, dict[str, Any]]:
        """Return the report as a dict of five sections, plus a sixth if the run parsed numbers from strings."""
        number_conversion = {
            "non_numbers": dict(self.non_numbers),
            "total_non_numbers": sum(self.non_numbers.values()),
        }
        return {
            "data_dimensions": {
                "initial_rows": self.initial_rows,
                "final_rows": self.final_rows,
                "initial_columns": self.initial_columns,
                "final_columns": self.final_columns,
            },
            "column_dropping": {
                "columns_dropped": list(self.columns_dropped),
                "total_columns_dropped": len(self.columns_dropped),
            },
            "null_handling": {
                "rows_dropped_by_null": dict(self.null_drops),
                "imputation_summary": {
                    fill.column: {
                        "method": fill.method,
                        "imputation_value": fill.value,
                        "nulls_found": fill.nulls,
                    }
                    for fill in self.fills
                },
                "total_rows_dropped": sum(self.null_drops.values()),
                "total_imputations": sum(fill.nulls for fill in self.fills),
            },
            "duplicate_handling": {
                "duplicates_removed": self.duplicates_removed,
                "unique_rows_kept": self.unique_rows,
            },
            "date_conversion": {
                "columns_converted": list(self.dates),
                "details": {
                    name: asdict(counts) for name, counts in self.dates.items()
                },
            },
            **({"number_conversion": number_conversion} if self.non_numbers else {}),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the report as a single JSON document, overwriting any existing one."""
        write_json(spark, self.to_document(), path)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report with one row per metric. Table-level metrics have an empty ``column_name``."""
        metrics = [(*count, None, None) for count in self._counts()]
        metrics += [("null_handling", *_fill_to_row(fill)) for fill in self.fills]
        schema = "section string, column_name string, metric string, n bigint, fill_text string, fill_number double"
        return create_small_df(spark, metrics, schema)

    def dimensions_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row with the row and column counts before and after cleaning, and the retention rate."""
        row_counts = self.initial_rows, self.final_rows, self.rows_removed
        column_counts = (
            self.initial_columns,
            self.final_columns,
            len(self.columns_dropped),
        )
        schema = """initial_rows bigint, final_rows bigint, rows_removed bigint,
            initial_columns bigint, final_columns bigint, columns_removed bigint, retention_rate double"""
        return create_small_df(
            spark, [(*row_counts, *column_counts, self.retention_rate)], schema
        )

    def dates_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per date column with its parse success and error counts."""
        rows = [
            (name, counts.successes, counts.errors)
            for name, counts in self.dates.items()
        ]
        return create_small_df(
            spark, rows, "column_name string, successes bigint, errors bigint"
        )

    def fills_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per imputed column with its method, null count and fill value."""
        schema = "column_name string, method string, nulls_found bigint, fill_text string, fill_number double"
        return create_small_df(spark, map(_fill_to_row, self.fills), schema)

    def _counts(self) -> Iterator[tuple[str, str, str, int]]:
        for section, entries in self.to_document().items():
            yield from (
                (section, "", metric, n)
                for metric, n in entries.items()
                if isinstance(n, int)
            )
        for name in self.columns_dropped:
            yield "column_dropping", name, "dropped", 1
        for name, counts in self.dates.items():
            yield from (
                ("date_conversion", name, metric, n)
                for metric, n in asdict(counts).items()
            )
        for name, dropped_count in self.null_drops.items():
            yield "null_handling", name, "rows_dropped_by_null", dropped_count


def _fill_to_row(fill: Fill) -> tuple[str, str, int, str | None, float | None]:
    """Convert a fill to a report row, with its value as a number for a median and as a string otherwise."""
    text, number = (
        (None, float(fill.value)) if fill.method == MEDIAN else (str(fill.value), None)
    )
    return fill.column, fill.method, fill.nulls, text, number


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read saved reports from a file, directory or glob, as one nested row per report."""
    return spark.read.json(path, _DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST")


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Flatten each nested report into one row of totals, for comparing runs."""
    details = F.map_values("date_conversion.details")
    zero = F.lit(0).cast("bigint")
    return reports.select(
        "data_dimensions.*",
        F.array_join(F.sort_array("column_dropping.columns_dropped"), ",").alias(
            "columns_dropped"
        ),
        "column_dropping.total_columns_dropped",
        "duplicate_handling.*",
        "null_handling.total_rows_dropped",
        "null_handling.total_imputations",
        F.array_join(
            F.sort_array(F.map_keys("null_handling.imputation_summary")), ","
        ).alias("columns_filled"),
        F.aggregate(details, zero, lambda acc, counts: acc + counts.successes).alias(
            "date_successes"
        ),
        F.aggregate(details, zero, lambda acc, counts: acc + counts.errors).alias(
            "date_errors"
        ),
        safe_divide(
            100 * F.col("data_dimensions.final_rows"), "data_dimensions.initial_rows"
        ).alias("retention_rate"),
    )
