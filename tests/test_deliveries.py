"""Tests for incremental loads into stored tables across replays, crashes and restarts."""

from datetime import date, datetime

import pytest

from tablewash import Rules
from tablewash.plans.deliveries import (
    Feed,
    append_history,
    append_unseen_rows,
    merge_changes,
    start_distinct_table,
    start_keyed_table,
)
from tablewash.plans.monitoring import fills_by_month, detect_quality_drift
from tablewash.queries.deliveries import clean_updates_saved_fills
from tablewash.sources import stored_table
from tablewash.sources.stored_table import KeyedTable, StoredTable
from tests.helpers import assert_rows

INITIAL_EXPORT = [(1, 0, "filed"), (1, 0, "filed"), (2, 0, None)]
DELIVERIES = {
    1: [(1, 5, "issued"), (1, 5, "issued"), (2, 0, None)],
    2: [(1, 5, "issued")],
    3: [(1, 3, "late"), (2, 1, ""), (3, 1, "new")],
}
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in DELIVERIES)
EXPECTED_HISTORY = [(JANUARY, 3, 1, 2, 3), (FEBRUARY, 1, 0, 1, 3), (MARCH, 3, 3, 0, 6)]
EXPECTED_CURRENT_ROWS = [(1, 5, "issued"), (2, 1, ""), (3, 1, "new")]
SCHEMA = "key int, version int, state string"


class SimulatedCrash(Exception):
    pass


def create_feed(spark, deliveries):
    rows = [
        (*row, datetime(2025, month, 9))
        for month, batch in deliveries.items()
        for row in batch
    ]
    rows_with_ids = [(*row, row_id) for row_id, row in enumerate(rows)]
    return Feed(
        spark.createDataFrame(rows_with_ids, f"{SCHEMA}, loaded timestamp_ntz, id int"),
        "id",
        "loaded",
    )


def inject_crash_at_version(patch, version_number):
    original_publish = stored_table.publish_json

    def publish_or_crash(spark, version, path):
        if version["number"] == version_number:
            raise SimulatedCrash
        original_publish(spark, version, path)

    patch.setattr(stored_table, "publish_json", publish_or_crash)


def run_append(spark, path, deliveries=DELIVERIES):
    table = StoredTable(spark, str(path))
    start_distinct_table(table, spark.createDataFrame(INITIAL_EXPORT, SCHEMA))
    append_unseen_rows(table, create_feed(spark, deliveries))
    return table


def open_keyed_table(spark, path):
    return KeyedTable(spark, str(path), ["key"], ["version"])


def run_merge(spark, path, deliveries=DELIVERIES):
    table = open_keyed_table(spark, path)
    start_keyed_table(table, spark.createDataFrame(INITIAL_EXPORT, SCHEMA), ["state"])
    merge_changes(table, create_feed(spark, deliveries))
    return table


def test_incremental_append_matches_backfill(spark, tmp_path):
    for month, batch in DELIVERIES.items():
        incremental_table = run_append(spark, tmp_path / "stepwise", {month: batch})
    for table in (incremental_table, run_append(spark, tmp_path / "at once [1]")):
        assert_rows(append_history(table), EXPECTED_HISTORY)
        assert_rows(
            table.read().select("key", "version", "state"),
            set(INITIAL_EXPORT).union(*DELIVERIES.values()),
        )


def test_append_resumes_from_first_uncommitted_batch_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_at_version(patch, 3)
        run_append(spark, tmp_path)
    assert_rows(append_history(StoredTable(spark, str(tmp_path))), EXPECTED_HISTORY[:1])
    for _ in range(2):
        assert_rows(append_history(run_append(spark, tmp_path)), EXPECTED_HISTORY)


def test_late_arriving_rows_reprocess_month_without_duplicating_history(
    spark, tmp_path
):
    run_append(spark, tmp_path)
    table = run_append(
        spark, tmp_path, DELIVERIES | {3: [*DELIVERIES[3], (4, 1, "straggler")]}
    )
    assert_rows(append_history(table), [*EXPECTED_HISTORY[:2], (MARCH, 4, 4, 0, 7)])


def test_saved_fills_are_reused_without_reading_export(spark, awkward_dir, tmp_path):
    first_run_rows = clean_updates_saved_fills(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    (tmp_path / "permit_updates.parquet").symlink_to(
        f"{awkward_dir}/permit_updates.parquet"
    )
    assert_rows(
        clean_updates_saved_fills(spark, str(tmp_path), str(tmp_path)), first_run_rows
    )


def test_append_rejects_mismatched_column_types(spark, tmp_path):
    table = run_append(spark, tmp_path, {})
    feed = create_feed(spark, DELIVERIES)
    mismatched_feed = Feed(
        feed.rows.withColumn("version", feed.rows.version.cast("double")),
        "id",
        "loaded",
    )
    with pytest.raises(ValueError, match="version"):
        append_unseen_rows(table, mismatched_feed)
    assert_rows(append_history(run_append(spark, tmp_path)), EXPECTED_HISTORY)


def test_interrupted_merge_leaves_last_committed_version_readable(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_at_version(patch, 4)
        run_merge(spark, tmp_path)
    assert_rows(
        open_keyed_table(spark, tmp_path).read(), [(1, 5, "issued"), (2, 0, None)]
    )
    resumed_table = run_merge(spark, tmp_path)
    assert_rows(resumed_table.read(), EXPECTED_CURRENT_ROWS)
    assert run_merge(spark, tmp_path).folders == resumed_table.folders


def test_merge_is_independent_of_batch_order(spark, tmp_path):
    for month in (3, 1):
        table = run_merge(spark, tmp_path, {month: DELIVERIES[month]})
    assert_rows(table.read(), EXPECTED_CURRENT_ROWS)


@pytest.mark.parametrize("base_rows, folders_left", [(5, 1), (20_000, 2)])
def test_compaction_preserves_rows_and_does_not_rewrite_large_base(
    spark, tmp_path, base_rows, folders_left
):
    table = open_keyed_table(spark, tmp_path)
    table.replace(
        spark.range(base_rows).selectExpr(
            "int(id) AS key", "-1 AS version", "string(hash(id)) AS state"
        )
    )
    merge_changes(table, create_feed(spark, DELIVERIES))
    uncompacted_df = table.read()
    table.compact(max_change_folders=1)
    assert len(table.folders) == folders_left
    assert len(table.unused_folders()) == 3 - folders_left
    assert_rows(table.read(), uncompacted_df.collect())


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        first_writer.read()
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


def test_months_before_first_valid_row_have_no_fill_values(spark):
    deliveries = {
        1: [(None, 1, "x")],
        2: [(1, 4, "a"), (2, 9, None)],
        3: [(1, 4, "a"), (3, 9, None)],
    }
    rules = Rules(required=["key"], medians=["version"], modes=["state"])
    result_df = fills_by_month(
        spark.createDataFrame([], SCHEMA), create_feed(spark, deliveries), rules
    )
    assert_rows(
        result_df,
        [(JANUARY, 0, None, None), (FEBRUARY, 2, 4, "a"), (MARCH, 3, 9, None)],
    )


def test_null_rate_increase_equal_to_tolerance_is_not_drift(spark):
    def make_rows(null_count):
        return [(1, 1, None)] * null_count + [(1, 1, "x")] * (10 - null_count)

    drift_df = detect_quality_drift(
        spark.createDataFrame(make_rows(3), SCHEMA),
        create_feed(spark, {1: make_rows(4), 2: make_rows(5)}),
        [],
    )
    flags_df = drift_df.filter("column_name = 'state'").select("load_month", "drifted")
    assert_rows(flags_df, [(JANUARY, False), (FEBRUARY, True)])
