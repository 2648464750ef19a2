"""Edge-case tests for spelling standardization, outlier detection and missing ID recovery."""

from tablewash.operators.id_recovery import recover_ids
from tablewash.operators.outliers import find_amount_outliers
from tablewash.operators.spellings import standardize_spellings
from tablewash.sources.memory import create_small_df
from tests.helpers import assert_rows

NAN = float("nan")


def test_standardize_spellings_uses_most_frequent_normalized_form_and_is_idempotent(
    spark, as_if_large
):
    values = ["Élan  Av", "\tÉlan Av ", "ÉLAN AV", "b", "B", " N/A", "Unknown", None]
    result_df = standardize_spellings(
        create_small_df(spark, zip(values), "`a.b` string"), ["a.b"]
    )
    expected = [("Élan Av", 0, 1)] * 3 + [
        ("B", 0, 1),
        ("B", 0, 0),
        (None, 1, 0),
        ("Unknown", 0, 0),
        (None, 0, 0),
    ]
    assert_rows(result_df, expected)
    assert_rows(
        standardize_spellings(result_df, ["a.b"]),
        [(text, 0, 0) for text, _, _ in expected],
    )


def test_amounts_equal_to_bounds_are_not_outliers(spark):
    amounts = [*[100.0] * 9, *[400.0] * 9, 12.5, 12.4, 3_200.0, 3_201.0, 0.0, None]
    outliers_df = find_amount_outliers(
        create_small_df(spark, zip(amounts), "cost double"), ["cost"], by=[], carry=[]
    )
    assert_rows(
        outliers_df.select("amount", "reason"),
        [(12.4, "low"), (3_201.0, "high"), (0.0, "not_positive")],
    )


def test_recover_ids_uses_nearest_matches_differing_in_at_most_two_columns(
    spark, as_if_large
):
    rows_with_id = [
        (1, "a", "b", "c", NAN),
        (1, "a", "b", "x", NAN),
        (2, "a", "y", "y", NAN),
        (3, None, None, "z", 1.0),
    ]
    rows_with_id += [(4, "z", "z", None, None)] * 2
    expected_outcomes = {
        ("a", "b", None, NAN): (1, 1, "recovered", 1),
        (None, None, None, None): (2, 2, "ambiguous", None),
        ("a", "q", "q", 0.0): (None, 0, "lost", None),
    }
    rows = rows_with_id + [(None, *values) for values in expected_outcomes] * 2
    result_df = recover_ids(
        create_small_df(spark, rows, "id int, p string, q string, r string, s double"),
        "id",
    )
    assert_rows(
        result_df,
        [(*values, *outcome) for values, outcome in expected_outcomes.items()],
    )
