"""Tests for model-based imputation, checked against a NumPy reference or by accuracy on held-out rows."""

import math
from collections import Counter
from statistics import fmean, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.operators.chained_fills import fill_chained
from tablewash.operators.learned_fills import (
    predict_amount,
    predict_label,
    assign_split_roles,
)
from tablewash.permits import MEASURES
from tablewash.queries.fills import (
    impute_chained,
    impute_cost_learned,
    impute_use_learned,
)
from tablewash.queries.shared_sql import DISTINCT_RECORDS
from tests.helpers import assert_rows, max_operator_output_rows, run_sql

NAN, INF = float("nan"), float("inf")


def numpy_chained_imputation(rows, sweeps):
    """Compute the expected chained imputation result for (id, *measures) rows with NumPy."""
    observed = np.array([row[1:] for row in rows], dtype=float)
    missing_mask = ~(np.isfinite(observed) & (observed >= 0))
    log_values = np.log1p(np.where(missing_mask, np.nan, observed))
    log_values = np.where(missing_mask, np.nanmean(log_values, axis=0), log_values)
    for target in list(range(log_values.shape[1])) * sweeps:
        features = np.column_stack(
            [np.ones(len(log_values)), np.delete(log_values, target, axis=1)]
        )
        is_missing = missing_mask[:, target]
        weights = np.linalg.lstsq(
            features[~is_missing], log_values[~is_missing, target]
        )[0]
        log_values[is_missing, target] = np.maximum(features[is_missing] @ weights, 0)
    imputed = np.where(
        missing_mask,
        np.where(np.expm1(log_values) < 0.01, 0.0, np.expm1(log_values)),
        observed,
    )
    return [
        (row[0], *values, count)
        for row, values, count in zip(
            rows, imputed.tolist(), missing_mask.sum(axis=1).tolist()
        )
    ]


def brute_force_labels(rows):
    """Append the expected prediction to each (text, label, role) row by scoring every label."""
    train = [
        ({"", *text.split()}, label) for text, label, role in rows if role == "train"
    ]
    label_counts = Counter(label for _, label in train)
    pair_counts = Counter((token, label) for tokens, label in train for token in tokens)

    def compute_weight(token, label):
        token_rate = sum(pair_counts[token, other] for other in label_counts) / len(
            train
        )
        pooled_count = sum(
            count
            for other, count in label_counts.items()
            if not pair_counts[token, other]
        )
        label_rate = (pair_counts[token, label] + 20 * token_rate) / (
            label_counts[label] + 20
        )
        pooled_rate = 20 * token_rate / (pooled_count + 20)
        return math.log(label_rate + 0.1 * token_rate) - math.log(
            pooled_rate + 0.1 * token_rate
        )

    def score_label(text, label):
        weights = [
            compute_weight(token, label)
            for token in {"", *(text or "").split()}
            if pair_counts[token, label]
        ]
        return sum(
            int(term * 1e6)
            for term in [math.log(label_counts[label] / len(train)), *weights]
        )

    return [
        (
            *row,
            min(label_counts, key=lambda label: (-score_label(row[0], label), label)),
        )
        for row in rows
    ]


def filter_by_role(rows, role):
    return [row for row in rows if row.row_role == role]


def test_chained_imputation_of_permits_matches_numpy_reference(spark, sample_dir):
    records = run_sql(
        sample_dir, f"SELECT record_id, {', '.join(MEASURES)} FROM {DISTINCT_RECORDS}"
    ).fetchall()
    result_df = impute_chained(spark, sample_dir)
    assert result_df.dtypes == [
        ("record_id", "bigint"),
        *((name, "double") for name in MEASURES),
        ("gaps", "int"),
    ]
    assert_rows(result_df, numpy_chained_imputation(records, sweeps=5))


def test_chained_imputation_treats_invalid_values_as_missing_and_clips_at_zero(spark):
    data = [(n, float(n), float(100 - n * n)) for n in range(10)]
    data += [
        (10, 1e9, None),
        (10, 1e9, None),
        (11, NAN, 5.0),
        (12, -1.0, INF),
        (13, None, None),
    ]
    result_df = fill_chained(
        spark.createDataFrame(data, "id int, a double, b double"), ["a", "b"], sweeps=2
    )
    assert_rows(result_df, numpy_chained_imputation(data, sweeps=2))
    assert result_df.filter("id = 10").first().b == 0.0


def test_cost_model_beats_median_baseline_on_held_out_rows(spark, sample_dir):
    rows = impute_cost_learned(spark, sample_dir).collect()
    median = median_low(row.estimated_cost for row in filter_by_role(rows, "train"))
    test_rows = filter_by_role(rows, "test")
    log_mae = fmean(
        abs(math.log(row.predicted_cost / row.estimated_cost)) for row in test_rows
    )
    assert log_mae <= 0.8 * fmean(
        abs(math.log(median / row.estimated_cost)) for row in test_rows
    )


def test_use_model_beats_mode_baseline_on_held_out_rows(spark, sample_dir):
    rows = impute_use_learned(spark, sample_dir).collect()
    [(mode, _)] = Counter(
        row.existing_use for row in filter_by_role(rows, "train")
    ).most_common(1)
    test_rows = filter_by_role(rows, "test")
    accuracy = fmean(row.predicted_use == row.existing_use for row in test_rows)
    assert accuracy >= 0.2 + fmean(row.existing_use == mode for row in test_rows)


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_row_has_split_role_and_positive_finite_cost(spark, data_dir):
    role_sql = """CASE WHEN NOT coalesce(isfinite(estimated_cost) AND estimated_cost > 1, false) THEN 'fill'
        WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END"""
    result_df = impute_cost_learned(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"SELECT record_id, estimated_cost, {role_sql} FROM {DISTINCT_RECORDS}",
    ).fetchall()
    assert_rows(result_df.drop("predicted_cost", "filled_cost"), expected)
    for row in result_df.collect():
        assert 0 < row.predicted_cost < INF
        assert row.filled_cost == (
            row.predicted_cost if row.row_role == "fill" else row.estimated_cost
        )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_row_has_split_role_and_predicted_use_from_training_labels(
    spark, data_dir
):
    role_sql = "CASE WHEN existing_use IS NULL THEN 'fill' WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END"
    result_df = impute_use_learned(spark, data_dir)
    expected = run_sql(
        data_dir, f"SELECT record_id, existing_use, {role_sql} FROM {DISTINCT_RECORDS}"
    ).fetchall()
    assert_rows(result_df.drop("predicted_use", "filled_use"), expected)
    rows = result_df.collect()
    assert {row.predicted_use for row in rows} <= {
        row.existing_use for row in filter_by_role(rows, "train")
    }
    assert all(
        row.filled_use
        == (row.predicted_use if row.row_role == "fill" else row.existing_use)
        for row in rows
    )


@pytest.mark.parametrize(
    "known, amount, label",
    [("id % 5 = 0", None, None), ("id % 5 <= 1", 5.0, "shop")],
    ids=["none", "constant"],
)
def test_models_are_fit_on_training_rows_only(spark, known, amount, label):
    df = spark.range(20).selectExpr(
        "id", "if(id % 5 = 0, 900D, 5D) amount", "if(id % 5 = 0, 'hotel', 'shop') label"
    )
    split_df = assign_split_roles(df, F.expr(known), "id")
    assert_rows(
        predict_amount(split_df, "amount", ["label"], ["id"]).select("prediction"),
        [(amount,)] * 20,
    )
    assert_rows(
        predict_label(split_df, "label", "label", [], ["amount"]).select("prediction"),
        [(label,)] * 20,
    )


def test_predict_amount_is_robust_to_large_sentinel_values(spark):
    df = spark.range(700).selectExpr(
        "id", "id % 2 kind", "if(id % 7 = 0, 999999999D, 100D + 900 * (id % 2)) amount"
    )
    predictions_df = predict_amount(
        assign_split_roles(df, F.lit(True), "id"), "amount", ["kind"], []
    )
    assert dict(predictions_df.select("kind", "prediction").collect()) == pytest.approx(
        {0: 100, 1: 1_000}, rel=0.05
    )


def test_predict_amount_fits_small_high_cost_category(spark):
    df = spark.range(700).selectExpr(
        "id", "id % 7 kind", "if(id % 7 = 0, 2.1e6, 5e3) * (0.9 + id % 3 / 10) amount"
    )
    predictions_df = predict_amount(
        assign_split_roles(df, F.lit(True), "id"), "amount", ["kind"], []
    )
    assert predictions_df.filter("kind = 0").first().prediction == pytest.approx(
        2.1e6, rel=0.1
    )


def test_predict_label_handles_many_balanced_classes(spark, as_if_large):
    df = spark.range(6_000).selectExpr(
        "id", "'use ' || id div 5 AS label", "'work on the w' || id div 5 AS text"
    )
    predictions_df = predict_label(
        assign_split_roles(df, F.lit(True), "id"), "label", "text", [], []
    )
    assert (
        predictions_df.filter("row_role = 'test' AND prediction = label").count()
        == 1_200
    )


def test_predict_label_identifies_rare_class_from_tokens_more_frequent_in_other_classes(
    spark,
):
    tokens = [f"w{index}" for index in range(12)]
    data = [
        (n, token, f"{token} use {category}")
        for token in tokens
        for category in range(9)
        for n in range(25)
    ]
    data += [(n, " ".join(tokens), "mixed use") for n in range(20)]
    df = assign_split_roles(
        spark.createDataFrame(data, "id int, text string, label string"),
        F.lit(True),
        "id",
    )
    predictions_df = predict_label(df, "label", "text", [], []).filter(
        "prediction = 'mixed use'"
    )
    assert_rows(predictions_df.select("label"), [("mixed use",)] * 20)


def test_predict_label_does_not_truncate_long_text(spark):
    label_by_token = {"till": "shop", "bed": "hotel"}
    data = [
        (n, "the " * 6_000 + token, label)
        for n in range(10)
        for token, label in label_by_token.items()
    ]
    df = assign_split_roles(
        spark.createDataFrame(data, "id int, text string, label string"),
        F.lit(True),
        "id",
    )
    assert predict_label(df, "label", "text", [], []).filter(
        "prediction = label"
    ).count() == len(data)


def test_scoring_avoids_cross_join_of_records_and_labels(spark):
    df = spark.range(2_000).selectExpr(
        "id", "'use ' || id % 41 AS label", "'work on the w' || id % 41 AS text"
    )
    predictions_df = predict_label(
        assign_split_roles(df, F.lit(True), "id"), "label", "text", [], []
    )
    assert max_operator_output_rows(predictions_df) <= 2_000 * 5
    assert predictions_df.filter("prediction = label").count() == 2_000


@pytest.mark.parametrize(
    "block_tokens, band_labels", [(10_000, 100), (40, 3), (200, 1)]
)
def test_predictions_are_independent_of_block_and_band_size(
    spark, as_if_large, monkeypatch, block_tokens, band_labels
):
    monkeypatch.setattr("tablewash.operators.learned_fills._BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr("tablewash.operators.learned_fills._BAND_LABELS", band_labels)
    data = [
        (f"a{n % 4} b{n % 6} c{n % 21}", f"use {n % 9}", "train" if n % 5 else "test")
        for n in range(150)
    ]
    data += [
        ("tied", label, "train") for label in ["shop", "Shop", "shop ", "échoppe"]
    ] * 20
    data += [
        (text, None, "fill")
        for text in [None, "", "unseen", "unseen a1", "tied", "tied"]
    ]
    df = spark.createDataFrame(data, "text string, label string, row_role string")
    assert_rows(predict_label(df, "label", "text", [], []), brute_force_labels(data))
