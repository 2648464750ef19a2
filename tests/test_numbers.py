import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tablewash.functions.numbers import decimal_sort_key, try_cast_text
from tests.helpers import assert_rows


def test_try_cast_text_parses_numbers_strictly(spark):
    expected = [
        ("+007", 7, 7.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
        ("1.", None, 1.0),
        ("-.5E+1", None, -5.0),
        ("NaN", None, float("nan")),
        ("-Infinity", None, float("-inf")),
        *(
            (text, None, None)
            for text in [
                "4F",
                "1d",
                "0x10",
                " 1",
                "1\n",
                "1,000",
                "٣",
                "nan",
                ".",
                "",
                None,
            ]
        ),
    ]
    text_col = F.col("text")
    df = spark.createDataFrame([row[:1] for row in expected], "text string")
    assert_rows(
        df.select(
            text_col,
            try_cast_text(text_col, IntegerType()),
            try_cast_text(text_col, DoubleType()),
        ),
        expected,
    )


def test_decimal_sort_key_orders_by_exact_value_then_text(spark):
    rng = random.Random(0)
    integer_parts = [
        "0",
        "00",
        "1",
        "01",
        "9",
        "10",
        "100",
        "9" * 45,
        "9" * 44 + "8",
        "1" + "0" * 45,
    ]
    fractional_parts = [
        "",
        ".0",
        ".00",
        ".5",
        ".50",
        ".05",
        ".55",
        ".9",
        "." + "0" * 45 + "1",
    ]
    values = [
        sign + integer + frac
        for sign in ("", "-")
        for integer in integer_parts
        for frac in fractional_parts
    ]
    rng.shuffle(values)
    sorted_df = spark.createDataFrame(
        [(text,) for text in values], "text string"
    ).orderBy(decimal_sort_key(F.col("text")))
    assert [row.text for row in sorted_df.collect()] == sorted(
        values, key=lambda text: (Decimal(text), text)
    )
