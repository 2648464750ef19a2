"""Test streaming queries over multiple micro-batches, including a restart that replays the last batch."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tablewash import RuleError, Rules
from tablewash.operators.fills import Fill
from tablewash.queries.streams import stream_clean_csv
from tablewash.sources.csv import read_csv_text
from tablewash.streaming.aggregates import (
    daily_quality,
    last_known_values,
    read_modes,
    track_modes,
)
from tablewash.streaming.cleaning import clean_stream, deduplicate_stream
from tablewash.streaming.sinks import append_to_parquet, read_upserted, upsert_to_table
from tablewash.streaming.sources import stream_csv, stream_parquet
from tests.helpers import assert_rows

NAN = float("nan")
ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": 1}
SCHEMA = "id int, changed timestamp_ntz, loaded timestamp_ntz, record int, state string, cost double, day string"
LAST_YEAR = datetime(2024, 5, 1)
MAY_1 = datetime(2025, 5, 1)
MAY_2 = datetime(2025, 5, 2)
MAY_9 = datetime(2025, 5, 9)

BATCHES_BEFORE_RESTART = [
    [
        (1, MAY_1, MAY_2, 7, "issued", NAN, "5/1/25"),
        (2, MAY_1, MAY_2, 7, "issued", NAN, "5/1/25"),
    ],
    [(3, MAY_2, MAY_2, 8, None, None, "soon")],
]
BATCHES_AFTER_RESTART = [
    [
        (4, LAST_YEAR, MAY_9, 7, "filed", 10.0, None),
        (5, MAY_2, MAY_9, 8, None, None, "soon"),
        (6, None, MAY_9, None, None, 10.0, "soon"),
    ]
]


def delete_last_checkpoint_commit(table_dir):
    """Simulate a failure after the last batch was written to the sink but before it was committed to the checkpoint."""
    commits_dir = table_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(spark, base_dir, start_query):
    """Run ``start_query(stream_df, table_path)`` once per set of batches and return the table path."""
    source_path = str(base_dir / "feed")
    table_dir = base_dir / "table"
    for batches in (BATCHES_BEFORE_RESTART, BATCHES_AFTER_RESTART):
        if table_dir.exists():
            delete_last_checkpoint_commit(table_dir)
        for batch in batches:
            spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(
                source_path, mode="append"
            )
        start_query(
            stream_parquet(spark, source_path, batch_limit=ONE_FILE_PER_TRIGGER),
            str(table_dir),
        ).awaitTermination()
    return str(table_dir)


def test_deduplicate_stream_emits_each_change_exactly_once(spark, tmp_path):
    def start_query(stream_df, table_path):
        return append_to_parquet(
            deduplicate_stream(stream_df.select("changed", "record", "cost")),
            table_path,
        )

    result_df = spark.read.parquet(run_with_restart(spark, tmp_path, start_query))
    assert_rows(
        result_df,
        [(MAY_1, 7, NAN), (MAY_2, 8, None), (LAST_YEAR, 7, 10.0), (None, None, 10.0)],
    )


def test_late_row_updates_metrics_for_its_event_date(spark, tmp_path):
    def start_query(stream_df, table_path):
        metrics_df = daily_quality(
            stream_df, "changed", "loaded", {"null_ids": "record"}, ["day"]
        )
        return upsert_to_table(metrics_df, ["change_day"], table_path)

    result_df = read_upserted(
        spark, ["change_day"], run_with_restart(spark, tmp_path, start_query)
    )
    expected = [
        (LAST_YEAR.date(), 1, 1, 0, 0, 0),
        (MAY_1.date(), 2, 0, 0, 2, 0),
        (MAY_2.date(), 2, 1, 0, 0, 2),
        (MAY_9.date(), 1, 0, 1, 0, 1),
    ]
    assert_rows(result_df, expected)


def test_late_row_fills_missing_values_without_overwriting(spark, tmp_path):
    def start_query(stream_df, table_path):
        latest_df = last_known_values(
            stream_df, "record", ["changed", "id"], ["id", "state", "cost"]
        )
        return upsert_to_table(latest_df, ["record"], table_path)

    result_df = read_upserted(
        spark, ["record"], run_with_restart(spark, tmp_path, start_query)
    )
    assert_rows(result_df, [(7, 3, 2, "issued", 10.0), (8, 2, 5, None, None)])


def test_modes_update_as_counts_accumulate(spark, tmp_path):
    def start_query(stream_df, table_path):
        return track_modes(stream_df, ["record", "state", "cost", "day"], table_path)

    result_df = read_modes(spark, run_with_restart(spark, tmp_path, start_query))
    assert_rows(
        result_df,
        [
            ("record", "7", 3, 1),
            ("state", None, 3, 3),
            ("cost", "10.0", 2, 2),
            ("day", "soon", 3, 1),
        ],
    )


def test_csv_files_are_cleaned_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    input_dir.mkdir()
    stream_df = stream_csv(
        spark,
        str(input_dir),
        StructType.fromDDL("`Item.ID` int, Day string, Cost double"),
        ONE_FILE_PER_TRIGGER,
    )
    with pytest.raises(RuleError, match="Colour"):
        clean_stream(stream_df, Rules(drop=["Colour"]), [])
    rules = Rules(dates=["Day"], required=["Item.ID"], medians=["Cost"])
    cleaned_df = clean_stream(stream_df, rules, [Fill("cost", "median", 4.0, 0)])
    batches = [
        [(1, "1/2/24", ""), ("", "", 1)],
        [("01", "1/2/24", ""), (1, "2024-1-2", "NaN"), (2, "two\nlines", 9)],
    ]
    for batch_index, records in enumerate(batches):
        if table_dir.exists():
            delete_last_checkpoint_commit(table_dir)
        with (input_dir / f"{batch_index}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([stream_df.columns, *records])
        append_to_parquet(cleaned_df, str(table_dir)).awaitTermination()
    assert_rows(
        spark.read.parquet(str(table_dir)),
        [(4.0, date(2024, 1, 2), 1)] * 2 + [(9.0, None, 2)],
    )


def test_resumed_export_stream_writes_only_new_records(spark, sample_dir, tmp_path):
    records = pq.read_table(f"{sample_dir}/permit_csv.parquet")
    landing_dir = tmp_path / "live_export" / "inbox"
    (tmp_path / "permits.parquet").symlink_to(f"{sample_dir}/permits.parquet")
    for snapshot in (records[20:50], records[:50], records[:50]):
        pq.write_table(snapshot, tmp_path / "permit_csv.parquet")
        stream_clean_csv(spark, str(tmp_path), str(tmp_path))
    assert len(list(landing_dir.iterdir())) == 2
    assert read_csv_text(spark, f"{landing_dir}/*").count() == sum(
        map(bool, records["csv_text"][:50].to_pylist())
    )


def test_stream_csv_maps_columns_by_position_with_blank_header_name(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(",a\n0,x\n")
    stream_df = stream_csv(
        spark,
        str(tmp_path / "inbox"),
        StructType.fromDDL("line int, a string"),
        check_header=False,
    )
    append_to_parquet(stream_df, str(tmp_path / "table")).awaitTermination()
    assert_rows(spark.read.parquet(str(tmp_path / "table")), [(0, "x")])


def test_starting_stream_preserves_session_config(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "feed"))
    original_conf = spark.conf.getAll
    stream_df = deduplicate_stream(stream_parquet(spark, str(tmp_path / "feed")))
    append_to_parquet(stream_df, str(tmp_path / "table")).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDB" in (tmp_path / "table" / "_checkpoint" / "offsets" / "0").read_text()
    )
