"""Tests for the file-to-file cleaning job and the CLI."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from tablewash import (
    JobConfig,
    RuleError,
    Rules,
    clean,
    read_csv,
    run_job,
    write_parquet,
)
from tablewash.cli import main
from tablewash.plans.jobs import WRITERS
from tablewash.queries.catalog import QUERIES
from tablewash.sources.scratch import Scratch
from tests.helpers import assert_rows

RAW_CSV = """Item ID,Sold On,Added,Price,Note
1,03/04/2024,2024-01-01,10," keep ""this""
text "
1,03/04/2024,2024-01-01,10," keep ""this""
text "
2,soon,2024-01-02,,
,2024.1.1,2024-01-03,99,lost
"""

RULES_YAML_TEMPLATE = """
data_path: {folder}/raw.csv
processed_data_path: {folder}/new/clean
cleaning_config:
  cols_to_drop: []
  date_cols: [Sold On, Added]
  null_handling_config:
    drop_rows_if_null: [Item ID]
    impute_with_category: {{Note: none}}
    impute_with_median: [Price]
"""

EXPECTED_CLEAN_ROWS = [
    (date(2024, 1, 1), 1, ' keep "this"\ntext ', 10, date(2024, 3, 4)),
    (date(2024, 1, 2), 2, "none", 10, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_CSV)
    (tmp_path / "rules.yml").write_text(RULES_YAML_TEMPLATE.format(folder=tmp_path))
    return tmp_path


@pytest.fixture
def config(folder):
    return JobConfig(
        str(folder / "raw.csv"),
        str(folder / "new" / "clean"),
        Rules(required=["Item ID"]),
    )


def test_clean_command_writes_table_and_report(spark, folder, capsys):
    assert main(["clean", str(folder / "rules.yml")]) == 0
    schema = StructType.fromDDL("added date, item_id int, price int, sold_on date")
    assert_rows(
        read_csv(spark, str(folder / "new" / "clean"), schema), EXPECTED_CLEAN_ROWS
    )
    report = json.loads((folder / "new" / "clean.report.json").read_text())
    assert report == json.loads(capsys.readouterr().out)
    assert (
        report["null_handling"]["imputation_summary"]["price"]["imputation_value"] == 10
    )


def test_clean_command_with_explicit_schema_and_parquet_output(spark, folder):
    (folder / "schema.ddl").write_text(
        "`Item ID` bigint, `Sold On` string, Added string, Price int, Note string"
    )
    options = [
        "--schema",
        str(folder / "schema.ddl"),
        "--output-format",
        "parquet",
        "--report",
        str(folder / "r.json"),
    ]
    assert main(["clean", str(folder / "rules.yml"), "--exact-medians", *options]) == 0
    assert_rows(spark.read.parquet(str(folder / "new" / "clean")), EXPECTED_CLEAN_ROWS)
    assert (folder / "r.json").exists()


@pytest.mark.parametrize(
    "old, new, message",
    [
        ("raw.csv", "absent.csv", "absent.csv"),
        ("[Sold On, Added]", "[Sold, Removed]", "['Sold', 'Removed']"),
        ("[Price]", "[Note]", "note has no median"),
        ("cols_to_drop", "columns_to_drop", "unknown key 'columns_to_drop'"),
    ],
)
def test_clean_command_fails_before_writing(folder, caplog, old, new, message):
    (folder / "rules.yml").write_text(
        (folder / "rules.yml").read_text().replace(old, new)
    )
    assert main(["clean", str(folder / "rules.yml")]) == 1
    assert message in caplog.text
    assert not (folder / "new").exists()


def test_median_imputation_skips_all_null_column(spark, config):
    Path(config.input_path).write_text("ID,Unit Price,Weight\n1,4,\n2,9,\n3,,\n")
    result = run_job(
        spark, replace(config, rules=Rules(medians=["Unit Price", "weight"]))
    )
    assert_rows(result.rows, [(1, 4, None), (2, 9, None), (3, 4, None)])


@pytest.mark.parametrize("numbers", [1, 500])
def test_median_rule_rejects_string_column_regardless_of_numeric_ratio(
    spark, config, numbers
):
    Path(config.input_path).write_text(
        'ID,Cost\n1,"$12,500"\n1,TBD\n' + "2,4\n" * numbers
    )
    with pytest.raises(RuleError, match="cost has no median"):
        run_job(spark, replace(config, rules=Rules(medians=["Cost"])))
    assert not Path(config.output_path).exists()


def test_schema_inference_preserves_distinct_rows(spark, config):
    Path(config.input_path).write_text(
        f"Unit,Serial,Sold\n4F,{10**20},TRUE\n4D,{10**20},TRUE\n4D,{10**20 + 1},TRUE\n"
    )
    result_df = run_job(spark, replace(config, rules=Rules())).rows
    assert_rows(
        result_df,
        [
            (str(10**20), True, "4F"),
            (str(10**20), True, "4D"),
            (str(10**20 + 1), True, "4D"),
        ],
    )


def test_interrupted_rerun_leaves_no_stale_report(spark, config, monkeypatch):
    report_path = Path(run_job(spark, config).report_path)
    monkeypatch.setitem(WRITERS, "csv", Mock(side_effect=KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        run_job(spark, config)
    assert json.loads(report_path.read_text()) == {"status": "unfinished"}


def test_each_step_is_logged_with_its_counts(folder, caplog):
    main(["clean", str(folder / "rules.yml")])
    for message in (
        "4 rows and removed 1 repeats",
        "2 dates of sold_on",
        "1 rows without item_id",
        "1 nulls of price",
    ):
        assert message in caplog.text


@pytest.mark.parametrize(
    "name", ["clean_csv_job", "clean_source_files", "csv_quarantine"]
)
def test_completed_job_cleans_up_scratch_files(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        "tablewash.sources.scratch._shared_root", lambda _: str(tmp_path / "scratch")
    )
    assert QUERIES[name](spark, awkward_dir, str(tmp_path / "work")).count() > 0
    assert list((tmp_path / "scratch").iterdir()) == []


def test_dates_are_parsed_only_by_date_rules(spark, config):
    Path(config.input_path).write_text("a,b,c\n20240131,2024-03-04,09:30\n")
    rules = Rules(dates=["a", "b"], date_layouts=["%Y%m%d", "%Y-%d-%m"])
    assert_rows(
        run_job(spark, replace(config, rules=rules)).rows,
        [(date(2024, 1, 31), date(2024, 4, 3), "09:30")],
    )


def test_job_rejects_paths_that_would_break_rerun(spark, folder, config):
    with pytest.raises(ValueError, match="overlaps"):
        run_job(
            spark, JobConfig(str(folder / "*.csv"), str(folder / "clean.csv"), Rules())
        )
    with pytest.raises(ValueError, match="part of the table"):
        run_job(spark, config, report_path=f"{config.output_path}/report.json")
    run_job(
        spark,
        JobConfig(str(folder / "*.csv"), str(folder / "below" / "clean.csv"), Rules()),
    )


def test_rerun_overwrites_partial_output(spark, config):
    first_run_rows = run_job(spark, config).rows.collect()
    output_dir = Path(config.output_path)
    # Simulate the files left by a run that was interrupted while committing its output.
    (output_dir / "_temporary" / "0").mkdir(parents=True)
    (output_dir / "part-00007-stopped.csv").write_bytes(
        next(output_dir.glob("part-*")).read_bytes()
    )
    assert_rows(run_job(spark, config).rows, first_run_rows)


def test_job_never_overwrites_input_or_unrelated_files(spark, folder, config):
    for overlapping_path in (folder, folder / "raw.csv"):
        with pytest.raises(ValueError, match="overlaps"):
            run_job(spark, replace(config, output_path=str(overlapping_path)))
    (folder / "papers").mkdir()
    (folder / "papers" / "part-numbers.txt").write_text("keep me")
    for existing_path in (folder / "papers", folder / "papers" / "part-numbers.txt"):
        with pytest.raises(FileExistsError, match="part-numbers.txt"):
            run_job(spark, replace(config, output_path=str(existing_path)))
    assert (folder / "raw.csv").read_text() == RAW_CSV
    assert (folder / "papers" / "part-numbers.txt").read_text() == "keep me"


def test_output_paths_are_not_treated_as_globs(spark, tmp_path):
    write_parquet(spark.range(1), str(tmp_path / "T10:30" / "out"))
    assert write_parquet(spark.range(2), str(tmp_path / "T10:30" / "out")).count() == 2
    for dir_name, file_name in [("out1", "part-00000-a"), ("out[1]", "letter.txt")]:
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / file_name).touch()
    with pytest.raises(FileExistsError, match="letter.txt"):
        write_parquet(spark.range(1), str(tmp_path / "out[1]"))


def test_explore_command_shows_records_and_missing_value_counts(folder, capsys):
    assert main(["explore", str(folder / "raw.csv")]) == 0
    stdout = capsys.readouterr().out
    assert "03/04/2024" in stdout
    assert stdout.splitlines()[-1].split() == ["5", "Note", "4", "1", "1"]


def test_list_and_query_commands(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(
            [
                "query",
                "rejected_rows",
                awkward_dir,
                "--work-dir",
                str(tmp_path / "work"),
            ]
        )
        == 0
    )
    assert (tmp_path / "work" / "quarantine" / "_SUCCESS").exists()
    assert (
        main(["query", "preview", awkward_dir, "--work-dir", str(tmp_path / "work")])
        == 1
    )
    assert (
        main(
            [
                "query",
                "audit_duplicates",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        QUERIES["audit_duplicates"](spark, awkward_dir).collect(),
    )


def test_scratch_space_uses_checkpoint_dir_and_cleanup_is_isolated(spark):
    unrelated_df = Scratch(spark, "neighbour").store(spark.range(3))
    with clean(spark.range(3), Rules()) as result:
        scratch_file = Path(urlparse(result.rows.inputFiles()[0]).path)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not scratch_file.exists()
    assert unrelated_df.count() == 3
