import csv
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tablewash import read_csv, write_csv
from tablewash.operators.csv_records import split_malformed_records
from tablewash.sources.csv import land_records, read_csv_text
from tests.helpers import assert_rows


def test_types_are_inferred_unless_declared(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffZip,Note,Cost\r\n01234,"two\nlines, ""é""",1.5\r\n7,NA,\r\n'.encode()
    )
    assert_rows(
        read_csv(spark, str(tmp_path)),
        [(1234, 'two\nlines, "é"', 1.5), (7, "NA", None)],
    )
    explicit_schema_df = read_csv(
        spark, str(tmp_path / "*.csv"), StructType.fromDDL("Cost int, Zip string")
    )
    assert_rows(
        explicit_schema_df, [("01234", 'two\nlines, "é"', None), ("7", "NA", None)]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_pads_short_records_and_truncates_long_records(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text(
        'a,b\n1\n\n2,x{}\n,""\n#3, y\\\n'.format(",surplus" * 30_000)
    )
    df = read_csv(
        spark,
        str(tmp_path),
        StructType.fromDDL("a string, b string"),
        multiline=multiline,
    )
    assert_rows(df, [("1", None), ("2", "x"), (None, None), ("#3", " y\\")])
    assert df.count() == len(df.select("b").collect()) == 4


@pytest.mark.parametrize("read", [read_csv, read_csv_text])
@pytest.mark.parametrize(
    "header, names", [(",a", ["_c0", "a"]), ("Note,note", ["Note0", "note1"])]
)
def test_blank_and_duplicate_headers_are_disambiguated_by_position(
    spark, tmp_path, read, header, names
):
    (tmp_path / "a.csv").write_text(f"{header}\nx,y\n")
    assert read(spark, str(tmp_path)).first().asDict() == dict(zip(names, "xy"))


@pytest.mark.parametrize(
    "other", [",Zip,Cost", ",Cost", ",Cost,Zip,More", "id,Cost,Zip"]
)
def test_blank_column_name_does_not_disable_header_validation(spark, tmp_path, other):
    (tmp_path / "a.csv").write_text(",Cost,Zip\n" + "0,10,94110\n" * 9)
    (tmp_path / "b.csv").write_text('\ufeff"","Cost",Zip\r\n0,10,94110\r\n')
    assert read_csv_text(spark, str(tmp_path)).distinct().count() == 1
    (tmp_path / "c.csv").write_text(f"{other}\n0,94110,10\n")
    with pytest.raises(
        Exception, match="headers of .* differ|header does not conform|CSV header"
    ):
        read_csv_text(spark, str(tmp_path)).collect()


def test_missing_input_and_mismatched_headers_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match=r"\['c'\]"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, c int"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_numbered_column_names_do_not_disable_header_validation(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,line1,line2,city,state\n1,a,b,c,d\n")
    (tmp_path / "b.csv").write_text("id,line1,line2,state,city\n2,a,b,d,c\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_rejects_nested_columns_before_overwriting_existing_output(spark, tmp_path):
    existing_df = write_csv(spark.range(3), str(tmp_path / "out[1]"))
    with pytest.raises(ValueError, match="tags"):
        write_csv(spark.sql("SELECT array(1) AS tags"), str(tmp_path / "out[1]"))
    assert existing_df.count() == 3


def test_arbitrary_text_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(0)
    chars = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "'",
        "a",
        "é",
        "\U0001f3e0",
        "\ufeff",
        "\0",
    ]
    data = [
        tuple("".join(rng.choices(chars, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(3_000)
    ]
    data += [("a", "b", "c"), ("x" * 100_000, "NA", "null")]
    assert_rows(
        write_csv(spark.createDataFrame(data, ["a", "b", "c"]), str(tmp_path / "out")),
        data,
    )
    actual = []
    for part_path in (tmp_path / "out").glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["a", "b", "c"]
        actual += map(tuple, records)
    assert sorted(actual) == sorted(data)


def test_typed_values_and_all_null_rows_round_trip(spark, tmp_path):
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 6)
    row = (
        2**63 - 1,
        float("-inf"),
        1e-320,
        True,
        date(1, 1, 1),
        timestamp,
        timestamp,
        Decimal("0.10"),
    )
    schema = "a bigint, b double, c double, d boolean, e date, f timestamp, g timestamp_ntz, h decimal(5, 2)"
    df = spark.createDataFrame([row, (None,) * len(row)], schema)
    assert_rows(write_csv(df, str(tmp_path / "wide")), df.collect())
    assert_rows(write_csv(df.select("a"), str(tmp_path / "narrow")), [row[:1], (None,)])


def test_landed_files_each_have_one_header(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", "1")
    records_df = spark.createDataFrame(
        [(text,) for text in ["a,b", '1,"x\ny"', "", "2,z"] * 5], "text string"
    )
    land_records(records_df.repartition(3), "text", "a,b", str(tmp_path / "landed"))
    assert_rows(
        read_csv(spark, str(tmp_path / "landed")),
        [("a", "b"), ("1", "x\ny"), ("2", "z")] * 5,
    )


def test_splits_records_into_valid_and_malformed(spark):
    # The last four records are intentionally corrupted.
    texts = [
        '1,"a,b"',
        '"2",',
        "x,a",
        "3",
        "4,a,",
        "",
        '5,"open',
        '6,5" nail',
        " ",
        "," * 30_000,
    ]
    records_df = spark.createDataFrame(list(enumerate(texts)), "line int, text string")
    valid_df, malformed_df = split_malformed_records(
        records_df, "text", StructType.fromDDL("n int, note string")
    )
    assert_rows(
        valid_df, [(0, 1, "a,b"), (1, 2, None), (6, 5, "open"), (7, 6, '5" nail')]
    )
    expected = [
        (2, 2, "bad_number", "n"),
        (3, 1, "too_few_fields", None),
        (4, 3, "too_many_fields", None),
        (8, 1, "too_few_fields", None),
        (9, 30_001, "too_many_fields", None),
    ]
    assert_rows(malformed_df.drop("text"), expected)
