import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewash.functions.dates import DATE_FORMATS, matched_format_number, parse_date
from tablewash.operators.dates import parse_date_columns

EXAMPLES = {
    **{
        datetime(2023, 1, 30, 22, 5, 9).strftime(fmt): date(2023, 1, 30)
        for fmt in DATE_FORMATS
    },
    "2023-01-30t10:00:00": date(2023, 1, 30),
    "2023/01/30 \t1:2:3 pm": date(2023, 1, 30),
    "2023-1-5": date(2023, 1, 5),
    "2023-01- 5": date(2023, 1, 5),
    "03/04/2023": date(2023, 3, 4),
    " 3/04/2023": date(2023, 4, 3),
    "03-04-2023": date(2023, 4, 3),
    "23-01-30": date(2030, 1, 23),
    "01/30/68": date(2068, 1, 30),
    "01/30/69": date(1969, 1, 30),
    "02/29/00": date(2000, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    **dict.fromkeys(
        ["2023-02-29", "1900-02-29", "2023-13-45", "0000-01-01", "soon", "", None]
    ),
    **dict.fromkeys(
        [
            "2023-01-30T24:00:00",
            "2023-01-30T10:00:60",
            "2023/01/30 13:00:00 PM",
            "2023/01/30 0:00:00 AM",
        ]
    ),
    **dict.fromkeys(
        [
            "2023-01-30 10:00:00",
            "2023-01-30T10:00:00.000",
            "2023-01-30T10:00:00Z",
            "01-30-2023",
            "2023",
        ]
    ),
    **dict.fromkeys(
        [
            " 2023-01-30",
            "2023-01-30 ",
            "2023-01-30\n",
            "2023-01- 30",
            "x\n2023-01-30",
            "2023-01-30|1920",
        ]
    ),
    "２０２３-01-30": None,
}


def parse_with_strptime(text, date_formats):
    for format_number, fmt in enumerate(date_formats, 1):
        try:
            return datetime.strptime(text, fmt).date(), format_number
        except ValueError:
            continue
    return None, None


def generate_fuzzed_dates(date_formats, count):
    """Yield rows of date strings in the given formats, most of them corrupted by one or two random edits."""
    rng = random.Random(0)
    for _ in range(count):
        timestamp = datetime(1950, 1, 1) + timedelta(
            seconds=rng.randrange(4_000_000_000)
        )
        chars = list(timestamp.strftime(rng.choice(date_formats)))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "", *"0123569 /-.:t\n"]
            )
        yield ("".join(chars),)


def test_parses_example_dates(spark):
    df = spark.createDataFrame([(text,) for text in EXAMPLES], "text string")
    assert dict(df.select("text", parse_date(F.col("text"))).collect()) == EXAMPLES


def test_invalid_calendar_date_falls_back_to_next_format(spark):
    text_col = F.lit("15/04/31")
    date_formats = ["%y/%m/%d", "%d/%m/%y"]
    assert tuple(
        spark.range(1)
        .select(
            parse_date(text_col, date_formats),
            matched_format_number(text_col, date_formats),
        )
        .first()
    ) == (
        date(2031, 4, 15),
        2,
    )


@pytest.mark.parametrize(
    "layouts",
    [
        DATE_FORMATS,
        ("%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S.%f", "%Y%m%d"),
        ("%y/%m/%d", "%d/%m/%y", "%m %y %d", "%m %d %y", "%y-%m-%d %H", "%d-%m-%y %H"),
    ],
)
def test_parsing_matches_strptime(spark, layouts):
    text_col = F.col("text")
    df = spark.createDataFrame(
        list(generate_fuzzed_dates(layouts, 6_000)), "text string"
    )
    for raw, parsed_date, format_number in df.select(
        text_col,
        parse_date(text_col, layouts),
        matched_format_number(text_col, layouts),
    ).collect():
        assert (parsed_date, format_number) == parse_with_strptime(raw, layouts), raw


def test_date_and_timestamp_columns_keep_their_date_and_other_types_become_null(spark):
    typed_df = spark.sql(
        "SELECT DATE '2020-05-06' a, TIMESTAMP_NTZ '2020-05-06 23:59:59' b, 20200506 c, 'x' d"
    )
    parsed_df = parse_date_columns(typed_df, ["a", "b", "c", "absent"])
    assert parsed_df.dtypes == [
        ("a", "date"),
        ("b", "date"),
        ("c", "date"),
        ("d", "string"),
    ]
    assert tuple(parsed_df.first()) == (date(2020, 5, 6), date(2020, 5, 6), None, "x")


@pytest.mark.parametrize("layout", ["%Y-%m", "%d %b %Y", "%Y-%m-%d %z", "%Y-%m-%d-%y"])
def test_rejects_unsupported_formats(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        parse_date(F.col("text"), [layout])
