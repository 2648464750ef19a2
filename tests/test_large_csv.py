"""Tests for splitting CSV files on record boundaries, with splits so small that most offsets fall mid-record."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablewash import read_csv
from tablewash.sources import large_csv
from tablewash.sources.csv import read_csv_text
from tests.helpers import assert_rows


@pytest.fixture
def treat_as_oversized(configure, monkeypatch):
    def lower_split_thresholds():
        configure("spark.sql.files.maxPartitionBytes", "300")
        monkeypatch.setattr(large_csv, "ONE_TASK_BYTES", 100)

    return lower_split_thresholds


def write_records(path, header, records, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *records])


@pytest.mark.parametrize(
    "header, line_end", [(["id", 'a,"\nb', "c"], "\n"), (["", "b", "B"], "\r\n")]
)
def test_splitting_keeps_all_records_intact(
    spark, tmp_path, treat_as_oversized, header, line_end
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('""\n\n,a é', k=rng.randint(1, 12))) for _ in range(600)
    ] + ["plain"] * 200
    records = [
        (record_id, rng.choice(texts), rng.choice(texts)) for record_id in range(300)
    ]
    records[100] = (100, "1,looks like,a record\n" * 60, "longer than several splits")
    write_records(tmp_path / "large.csv", header, records[2:], line_end)
    write_records(tmp_path / "small.csv", header, records[:2])
    expected_columns = read_csv(spark, str(tmp_path)).columns
    treat_as_oversized()
    df = read_csv(spark, str(tmp_path))
    assert df.columns == expected_columns
    assert len(df.inputFiles()) > 20
    assert_rows(df, records)


def test_splitting_does_not_change_parsing_of_malformed_quotes(
    spark, tmp_path, treat_as_oversized
):
    rng = random.Random(1)
    # Some of these fields have intentionally malformed quoting.
    fields = [
        '5" nail',
        'a "b" c"',
        ' "indented',
        '"closed"early',
        '"two\nlines"',
        '""',
        "plain",
        "",
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(300)]
    (tmp_path / "large.csv").write_text("\n".join(["a,b,c", *lines]))
    expected = read_csv_text(spark, str(tmp_path)).collect()
    treat_as_oversized()
    assert_rows(read_csv_text(spark, str(tmp_path)), expected)


def test_only_files_that_would_bottleneck_the_read_are_split(
    spark, tmp_path, treat_as_oversized
):
    for name in ("a.csv", "b.csv", "c.csv.gz"):
        (tmp_path / name).write_text("x\n" * 500)
    assert not large_csv.find_oversized_files(spark, str(tmp_path / "a.csv"))
    treat_as_oversized()
    assert large_csv.find_oversized_files(spark, str(tmp_path / "a.csv"))
    assert not large_csv.find_oversized_files(spark, str(tmp_path))
    assert not large_csv.find_oversized_files(spark, str(tmp_path / "c.csv.gz"))


def test_small_files_are_read_in_place_without_broadcast(
    spark, tmp_path, treat_as_oversized, as_if_large
):
    records = [(record_id, f"two\nlines {record_id}") for record_id in range(402)]
    records_by_file = {
        "large 1%.csv": records[:200],
        "large 2.csv": records[200:400],
        "small.csv": records[400:],
    }
    for name, file_records in records_by_file.items():
        write_records(tmp_path / name, ["id", "note"], file_records)
    treat_as_oversized()
    df = read_csv(spark, str(tmp_path))
    assert_rows(df, records)
    split_files = [file for file in df.inputFiles() if "piece=" in file]
    assert not any(
        "lines 400" in Path(urlparse(split_file).path).read_text()
        for split_file in split_files
    )
