import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash import RuleError, Rules
from tablewash.functions.names import standardize_header, standardize_names
from tablewash.operators.columns import (
    bind_rules,
    drop_columns,
    order_columns,
    standardize_columns,
)

HEADER_CASES = [
    (
        ["Unit Price (EUR)!", "  Due  Date ", "Plain_Name"],
        ["unit_price_eur", "due_date", "plain_name"],
    ),
    (["3rd Party", "12 34", "select"], ["3rd_party", "12_34", "select"]),
    (
        ["Größe m²", "ГОРОД", "地址（新）", "ΟΔΟΣ"],
        ["größe_m²", "город", "地址_新", "οδος"],
    ),
    (["x _ y", "__x__", "`a`.b"], ["x___y", "x", "a_b"]),
    (
        ["net total", "NET_TOTAL", "Net-Total"],
        ["net_total_2", "net_total_0", "net_total_1"],
    ),
    (
        ["  ", "", "?!"],
        ["invalid_col_name_1", "invalid_col_name_0", "invalid_col_name_2"],
    ),
    (["a b", "a-b", "a_b_0"], ["a_b_1", "a_b_2", "a_b_0"]),
    (["id", "id", "id_0", "ID_0"], ["id_1", "id_2", "id_0_1", "id_0_0"]),
    ([], []),
]


@pytest.mark.parametrize("raw, expected", HEADER_CASES)
def test_standardize_names(raw, expected):
    assert standardize_names(raw) == expected


@settings(database=None, deadline=None)
@given(st.lists(st.text(max_size=6) | st.text("aA_ 01", max_size=4), max_size=12))
def test_standardize_names_returns_unique_names_and_is_idempotent(raw):
    names = standardize_names(raw)
    assert len(set(names)) == len(raw)
    assert standardize_names(names) == names


def test_standardize_header_matches_standardize_names(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "_",
        "_0",
        "_1",
        " ",
        "-",
        "İ",
        "ß",
        "Σ",
        "²",
        "é",
        "\U0001d400",
        "Ａ",
        "\n",
    ]
    headers = [raw for raw, _ in HEADER_CASES]
    headers += [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(12)]
        for _ in range(400)
    ]
    df = spark.createDataFrame([(raw,) for raw in headers], "raw array<string>")
    for raw, names in df.select("raw", standardize_header(F.col("raw"))).collect():
        assert names == standardize_names(raw)


def test_renaming_preserves_values_types_and_column_order(spark):
    df = standardize_columns(
        spark.sql("SELECT 'x', 1, true, 2.5D").toDF("Is.Open?", "size", "SIZE", "size")
    )
    assert df.dtypes == [
        ("is_open", "string"),
        ("size_1", "int"),
        ("size_0", "boolean"),
        ("size_2", "double"),
    ]
    assert tuple(df.first()) == ("x", 1, True, 2.5)


def test_drop_and_order_columns_treat_names_literally(spark):
    df = spark.sql("SELECT 1, 2, 3, 4").toDF("b", "a.b", "Z", "`")
    assert drop_columns(df, ["a.b", "z", "absent"]).columns == ["b", "Z", "`"]
    assert drop_columns(df, []).columns == df.columns
    assert order_columns(df).first().asDict() == {"Z": 3, "`": 4, "a.b": 2, "b": 1}
    assert order_columns(df).columns == ["Z", "`", "a.b", "b"]


def test_bind_rules_resolves_raw_or_standardized_names_and_preserves_constants():
    rules = Rules(drop=["Note"], dates=["due_date"], constants={"City": "City"})
    bound_rules = bind_rules(rules, ["Due Date", "City", "Note", "Note"])
    assert bound_rules == Rules(
        drop=["note_0", "note_1"], dates=["due_date"], constants={"city": "City"}
    )


def test_bind_rules_reports_exactly_the_missing_columns():
    rules = Rules(
        drop=["a"],
        dates=["Here", "b"],
        required=["c"],
        constants={"d": ""},
        medians=["e"],
        modes=["HERE"],
    )
    with pytest.raises(RuleError, match=r"\['a', 'b', 'c', 'd', 'e', 'HERE'\]"):
        bind_rules(rules, ["Here"])
