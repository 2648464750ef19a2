from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from tablewash.functions.cells import row_digest
from tablewash.operators.duplicates import (
    duplicate_histogram,
    count_duplicates,
    distinct_rows,
    latest_per_key,
)
from tests.helpers import assert_rows

NAN = float("nan")


def test_duplicate_detection_matches_nulls_nans_and_exact_strings(spark):
    data = [("a", NAN)] * 3 + [(None, None)] * 2 + [("A", NAN), ("a ", NAN), ("", None)]
    df = spark.createDataFrame(data, "`the.text` string, count double")
    assert_rows(
        count_duplicates(df),
        [("a", NAN, 3), (None, None, 2), ("A", NAN, 1), ("a ", NAN, 1), ("", None, 1)],
    )
    assert_rows(duplicate_histogram(df), [(1, 3, 0), (2, 1, 1), (3, 1, 2)])


def test_row_digest_matches_distinct_semantics(spark):
    strings = [None, "", "a", "null", '","1":"a', "\\"]
    numbers = [None, 0.0, -0.0, NAN, 5e-324]
    timestamps = [None, datetime(2020, 1, 1), datetime(2020, 1, 1, microsecond=1)]
    schema = "a string, b string, c double, d timestamp, e timestamp_ntz"
    df = spark.createDataFrame(
        list(product(strings, strings, numbers, timestamps, timestamps)) * 2, schema
    )
    hashed_df = df.withColumn("digest", row_digest(df.schema.fields))
    assert (
        hashed_df.select("digest").distinct().count()
        == hashed_df.distinct().count()
        == df.distinct().count()
    )


def test_deduplication_keeps_rows_differing_only_in_unselected_columns(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (1, None, "x"), (1, None, "x")], "id int, a string, b string"
    )
    assert_rows(distinct_rows(df, ["id"]), [(1,), (1,)])
    assert_rows(count_duplicates(df, keep=["a", "id"]), [("x", 1, 1), (None, 1, 2)])


def test_nested_columns_are_compared_by_value_even_when_not_selected(spark):
    df = spark.createDataFrame(
        [(1, 1, [0.0]), (1, 1, [-0.0]), (1, 1, [None])],
        "id int, a int, b array<double>",
    )
    assert distinct_rows(df, ["id"]).count() == df.distinct().count() == 2


def test_latest_per_key_ranks_null_lowest_and_nan_highest(spark):
    data = [
        (None, 1, "old"),
        (-1.0, 1, "new"),
        (NAN, 2, "new"),
        (9.0, 2, "old"),
        (None, None, "only"),
    ]
    df = spark.createDataFrame(data, "version double, key int, state string")
    assert_rows(
        latest_per_key(df, ["key"], [F.col("version")]), [data[1], data[2], data[4]]
    )
