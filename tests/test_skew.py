"""Force the code paths for large or skewed data on small inputs and compare the results with plain Python."""

import random
from collections import defaultdict
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tablewash import Rules
from tablewash.operators import sketches
from tablewash.operators.fills import learn_fills
from tablewash.operators.frequencies import value_counts
from tablewash.operators.linking import connected_components, link_cases
from tablewash.operators.medians import lower_medians, running_medians
from tablewash.operators.skew import (
    SLICE,
    find_hot_keys,
    lookup_join,
    with_range_slices,
    with_previous_row,
)
from tests.helpers import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_keys(count):
    rng = random.Random(0)
    return [rng.choice([None, 0, 0, rng.randrange(40)]) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = generate_skewed_keys(600)
    names = {key: f"name {key}" for key in [None, *range(0, 60, 2)]}
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    lookup_df = spark.createDataFrame(list(names.items()), "key bigint, name string")
    expected = {
        "inner": [(key, names[key]) for key in keys if key in names],
        "left": [(key, names.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how, hot=find_hot_keys(df, ["key"], 20)),
        expected[how],
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(0, 3_200, numPartitions=32).select(F.lit("hot").alias("key"))
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    joined_df = lookup_join(df, lookup_df, ["key"], hot=find_hot_keys(df, ["key"], 100))
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) <= 3_200 / 4


def test_range_slices_are_ordered_and_split_hot_key(spark):
    sliced_df = with_range_slices(
        spark.range(3_000).withColumn("key", F.lit(1)), ["key", "id"]
    )
    slice_ids = [row[SLICE] for row in sliced_df.orderBy("id").collect()]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 3_000 / 2


def test_previous_row_crosses_slice_boundaries(spark, configure):
    configure("spark.sql.shuffle.partitions", "11")
    data = [(key, position) for position, key in enumerate(generate_skewed_keys(300))]
    expected, last_position_by_key = [], {}
    for key, position in data:
        expected.append((key, position, last_position_by_key.get(key)))
        last_position_by_key[key] = position
    lagged_df = with_previous_row(
        spark.createDataFrame(data[::-1], "key int, place int"), ["key"], ["place"]
    )
    assert_rows(lagged_df.select("key", "place", "previous.place"), expected)


@pytest.mark.parametrize("most_values", [None, float("inf")], ids=["whole", "sliced"])
def test_group_medians(spark, configure, most_values):
    configure("spark.sql.shuffle.partitions", "11")
    rng = random.Random(1)
    data = [
        (key, rng.choice([None, 7, rng.randrange(-50, 500), rng.randrange(500)]))
        for key in generate_skewed_keys(900)
    ]
    values_by_key = defaultdict(list)
    for key, value in data:
        values_by_key[key] += [] if value is None else [value]
    counts_df = value_counts(
        spark.createDataFrame(data, "key int, amount int"), ["amount"], by=["key"]
    )
    expected = [
        (key, str(median_low(values)))
        for key, values in values_by_key.items()
        if values
    ]
    assert_rows(lower_medians(counts_df, ["key"], most_values=most_values), expected)


@pytest.mark.parametrize("most_values", [900, float("inf")], ids=["whole", "sliced"])
def test_running_medians_cross_slice_boundaries(spark, configure, most_values):
    configure("spark.sql.shuffle.partitions", "11")
    rng = random.Random(1)
    data = [
        (since, rng.randrange(100 * since, 100 * since + 150))
        for since in rng.choices([1, 2, 4], k=900)
    ]
    counts_df = value_counts(
        spark.createDataFrame([*data, (0, None)], "since int, amount int"),
        ["amount"],
        by=["since"],
    )
    medians_df = running_medians(
        counts_df, ["column_name"], F.lit([0, 1, 2, 3, 4]), most_values=most_values
    )
    expected = [
        (period, median_low(value for since, value in data if since <= period))
        for period in range(1, 5)
    ]
    assert_rows(medians_df.select("period", F.col("value_text").cast("int")), expected)


def test_sketches_stay_within_error_bounds_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_BUCKET", 3)
    df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "id", "if(id % 50 = 0, -1, id) AS mostly_rare"
    )
    for row in sketches.approx_quantiles(df, [], ["id"], [0, 5, 50, 100]).collect():
        assert (row.n, row.quantile) == (
            100_000,
            pytest.approx(1_000 * row.percent, abs=200),
        )
    assert sketches.approx_distinct(
        df.select("id")
    ).first().distinct_estimate == pytest.approx(100_000, rel=0.05)
    [frequent_item] = sketches.approx_frequent_values(df, ["mostly_rare"]).collect()
    assert (frequent_item.value_text, frequent_item.count_estimate) == (
        "-1",
        pytest.approx(2_000, abs=250),
    )


@pytest.mark.parametrize("count", [1, 2, 499, 1_001, 300_000])
def test_global_median_is_exact_with_sketch_based_bounds(spark, monkeypatch, count):
    monkeypatch.setattr(sketches, "TASKS_PER_BUCKET", 3)
    df = spark.range(0, count, numPartitions=16).selectExpr(
        "id * 7919 % 1000003 AS scattered", "id * id AS rising"
    )
    fills = learn_fills(
        df, Rules(medians=df.columns), exact_medians=True, complete_columns=True
    )
    expected = [
        median_low(n * 7919 % 1000003 for n in range(count)),
        median_low(n * n for n in range(count)),
    ]
    assert [fill.value for fill in fills] == expected


def test_link_cases_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(2)
    chain_ids = rng.sample(range(100, 900), 40)
    filings = [
        (record_id, f"chain {i + offset}")
        for i, record_id in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    filings += [(record_id, "hub") for record_id in range(1_000, 1_050)] + [
        (1_007, f"spoke {n}") for n in range(20)
    ]
    filings += [(1, None), (2, None), (2, "alone"), (None, "hub"), (None, "orphan")] * 2
    expected = [(record_id, min(chain_ids), 40, 41) for record_id in chain_ids]
    expected += [(record_id, 1_000, 50, 21) for record_id in range(1_000, 1_050)] + [
        (1, 1, 1, 0),
        (2, 2, 1, 1),
    ]
    df = spark.createDataFrame(filings, "id bigint, number string")
    assert_rows(link_cases(df, "id", "number"), expected)


def test_connected_components_with_salted_high_degree_nodes(spark):
    edges = [
        (hub, spoke) for hub in (0, 1_000, 2_000) for spoke in range(hub + 1, hub + 60)
    ] + [(7, 1_007), (5, 5)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one int, other int"), hot_key_rows=10
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(sizes_df, [(0, 120), (2_000, 60)])
