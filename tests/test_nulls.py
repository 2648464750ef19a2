from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewash import RuleError, Rules
from tablewash.operators.fills import Fill, apply_fills, learn_fills
from tablewash.operators.nulls import (
    apply_null_policy,
    drop_null_rows,
    null_drop_counts,
)
from tablewash.plans.cleaning import load_fills, save_fills
from tests.helpers import assert_rows

NAN, INF = float("nan"), float("inf")
BARELY_OVER_ONE = Decimal("1.0000000000000000000000001")


def create_single_column_df(spark, data_type, values):
    return spark.createDataFrame([(value,) for value in values], f"`a.b` {data_type}")


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize(
    "kind, values, expected",
    [
        ("double", [4.0, 9.0, None], [4.0, 9.0, 4.0]),
        ("double", [NAN, NAN, NAN, 1.0, None], [1.0] * 5),
        ("double", [NAN, 1.0], [NAN, 1.0]),
        ("double", [NAN, None], [NAN, None]),
        ("double", [INF, INF, 1.0, None], [INF, INF, 1.0, INF]),
        ("int", [7, 1, 3, None], [7, 1, 3, 3]),
        (
            "bigint",
            [2**60 + 1, 2**60 + 2, 2**60 + 3, None],
            [2**60 + 1, 2**60 + 2, 2**60 + 3, 2**60 + 2],
        ),
        ("decimal(30, 25)", [BARELY_OVER_ONE, None], [BARELY_OVER_ONE] * 2),
    ],
)
def test_median_imputation(spark, kind, values, expected, exact):
    df = create_single_column_df(spark, kind, values)
    imputed_df = apply_null_policy(df, Rules(medians=["a.b"]), exact_medians=exact)
    assert imputed_df.dtypes == df.dtypes
    assert_rows(imputed_df, [(value,) for value in expected])


@pytest.mark.parametrize(
    "kind, values, mode",
    [
        ("string", ["x", "x", "y", None, None], "x"),
        ("string", ["a", "B", None], "B"),
        ("string", ["", "", "x", None], ""),
        ("int", [10, 9, None], 9),
        ("string", ["x", None, None], None),
        ("string", [None], None),
    ],
)
def test_mode_ranks_by_frequency_then_non_null_then_smallest_value(
    spark, kind, values, mode
):
    fills = learn_fills(
        create_single_column_df(spark, kind, values), Rules(modes=["a.b"])
    )
    assert fills == (
        [] if mode is None else [Fill("a.b", "mode", mode, values.count(None))]
    )


def test_nulls_can_be_excluded_from_mode(spark):
    df = create_single_column_df(spark, "string", ["x", None, None])
    assert_rows(
        apply_null_policy(df, Rules(modes=["a.b"]), null_competes=False), [("x",)] * 3
    )


def test_fill_values_of_every_type_round_trip_through_json(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 6)
    row = (
        False,
        date(1500, 1, 1),
        timestamp,
        timestamp,
        Decimal("1.50"),
        0.5,
        -INF,
        2**63 - 1,
        "é",
    )
    schema = "a boolean, b date, c timestamp, d timestamp_ntz, e decimal(4,2), f float, g double, h bigint, i string"
    df = spark.createDataFrame([row, (None,) * len(row)], schema)
    save_fills(
        spark, learn_fills(df, Rules(modes=df.columns)), str(tmp_path / "fills.json")
    )
    assert_rows(
        apply_fills(df, load_fills(spark, str(tmp_path / "fills.json"))), [row, row]
    )


def test_null_policy_uses_first_rule_with_fill_value_and_ignores_dropped_rows(spark):
    data = [
        (1, 1, 1),
        (2, 2, 2),
        (3, 9, 9),
        (4, 9, 9),
        (5, None, None),
        (None, 9, 9),
        (None, 9, 9),
    ]
    df = spark.createDataFrame(data, "id int, a int, b int")
    rules = Rules(
        required=["id", "absent"],
        constants={"a": "0"},
        medians=["a", "b"],
        modes=["a", "b", "absent"],
    )
    assert_rows(apply_null_policy(df, rules), [*data[:4], (5, 0, 2)])


def test_learn_fills_reports_all_type_incompatible_rules(spark):
    df = spark.createDataFrame([], "name string, size int, tags array<string>")
    with pytest.raises(
        RuleError, match="name has no median; tags has no mode; size cannot hold 'big'"
    ):
        learn_fills(
            df, Rules(constants={"size": "big"}, medians=["name"], modes=["tags"])
        )


def test_only_true_nulls_drop_rows_and_drops_are_attributed_to_first_matching_rule(
    spark,
):
    data = [("", NAN, 1), (None, 1.0, 1), (None, None, 1), ("NA", None, 1)]
    df = spark.createDataFrame(data, "a string, b double, c int")
    assert_rows(drop_null_rows(df, ["a", "b"]), [("", NAN, 1)])
    assert_rows(null_drop_counts(df, ["c", "a", "b"]), [("a", 2, 2, 2), ("b", 3, 1, 1)])
