import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewash.llm.jaccard_join import JaccardJoin
from tablewash.llm.set_candidates import (
    choose_size_boundary,
    cross_group_pairs,
    build_postings,
    shared_posting_lists,
)
from tablewash.llm.shingles import SKETCH_WORDS
from tablewash.sources.memory import create_small_df
from tests.helpers import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_word_edits,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SETS_SCHEMA = "node bigint, size bigint, n_unique bigint, prefix array<bigint>"


def get_shingles(text, length):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_links(rows, threshold, length):
    canonical_ids = {}
    for doc_id, text in sorted(rows):
        canonical_ids.setdefault(get_shingles(text, length) or doc_id, doc_id)
    shingle_sets = [
        (doc_id, shingles)
        for shingles, doc_id in canonical_ids.items()
        if shingles != doc_id
    ]
    scored_pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    links = [
        (a, b, float(score))
        for a, b, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]
    return links, [
        (doc_id, canonical_ids[get_shingles(text, length) or doc_id])
        for doc_id, text in rows
    ]


def brute_force_components(rows, threshold=0.8, length=5):
    links, members = brute_force_links(rows, threshold, length)
    labels = dict(members)
    for left, right, _ in links:
        endpoint_labels = labels[left], labels[right]
        labels = {
            doc_id: min(endpoint_labels) if label in endpoint_labels else label
            for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(get_shingles(text, length)), labels[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicate_texts(rng):
    """Generate near-duplicates around the threshold, chains of cumulative edits, and short small-vocabulary texts."""
    texts, footer = [], generate_text(rng, 25)
    for length in (6, 9, 14, 30, 60, 120, 300):
        base = mutated = generate_text(rng, length)
        texts += [base, base.upper(), f"{base} more", f"{base} {footer}"]
        for _ in range(12):
            mutated = apply_word_edits(rng, mutated, 1)
            texts += [
                mutated,
                apply_word_edits(rng, base, rng.randrange(1, 2 + length // 40)),
            ]
    return assign_random_ids(
        texts
        + [generate_text(rng, rng.randrange(1, 25), vocabulary=2) for _ in range(80)]
        + EDGE_CASE_TEXTS * 2
    )


@pytest.mark.parametrize("boundary", [None, 40])
def test_components_match_brute_force(spark, boundary):
    rows = generate_near_duplicate_texts(random.Random(boundary or 0))
    result = JaccardJoin(boundary=boundary, block_bytes=20_000).components(
        create_documents_df(spark, rows)
    )
    assert_rows(result, brute_force_components(rows))


@pytest.mark.parametrize(
    "threshold, length, subset_size, boundary",
    [(0.8, 5, 2, 0), (0.8, 5, 2, 1_000), (0.8, 5, 3, 12), (0.5, 1, 3, 3)],
)
def test_links_match_brute_force_for_any_size_boundary(
    spark, threshold, length, subset_size, boundary
):
    rows = generate_near_duplicate_texts(random.Random(1))
    links, members = JaccardJoin(threshold, length, subset_size, boundary).links(
        create_documents_df(spark, rows)
    )
    expected_links, expected_members = brute_force_links(rows, threshold, length)
    assert any(similarity == threshold for _, _, similarity in expected_links)
    assert_rows(links, expected_links)
    assert_rows(members, expected_members)


def test_deduplicate_keeps_one_row_per_component_with_edge_cases(spark, as_if_large):
    rng = random.Random(2)
    text = generate_text(rng, 50)
    other_text = generate_text(rng, 50)
    long_text = generate_text(rng, 100_000)
    expected = [
        (3, text),
        (3, other_text),
        (None, "only here"),
        (8, None),
        (9, None),
        (10, long_text),
    ]
    rows = [
        *expected,
        (3, text),
        (None, text),
        (4, f"{other_text} more"),
        (11, apply_word_edits(rng, long_text, 100)),
    ]
    result = JaccardJoin().deduplicate(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows(
        result, [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected]
    )


def test_empty_table(spark):
    result = JaccardJoin().components(create_documents_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_size_boundary_increases_for_frequent_elements_with_rare_subsets(spark):
    single_overlap_sets = [
        (node, 30, 0, [0, *range(10 * node, 10 * node + 7)]) for node in range(1, 500)
    ]
    near_duplicate_sets = [(node, 30, 0, list(range(8))) for node in range(1, 500)]
    assert (
        choose_size_boundary(
            create_small_df(spark, single_overlap_sets, SETS_SCHEMA), 2
        )
        > 30
    )
    assert (
        choose_size_boundary(
            create_small_df(spark, near_duplicate_sets, SETS_SCHEMA), 2
        )
        <= 30
    )


def test_tiled_posting_list_yields_only_cross_group_pairs_with_similar_sketches(spark):
    sets_df = create_small_df(
        spark, [(node, 30, 0, [1, 2, 3]) for node in range(41)], SETS_SCHEMA
    )
    sets_df = sets_df.withColumn(
        "sketch", F.array_repeat((F.col("node") == 40).cast("bigint"), SKETCH_WORDS)
    )
    postings_df = shared_posting_lists(
        build_postings(sets_df, 0, Fraction(4, 5), 2)
    ).withColumn("group", F.least("node", F.lit(7)))
    expected = [(left, right) for left, right in combinations(range(40), 2) if left < 7]
    assert_rows(
        cross_group_pairs(postings_df, sets_df, Fraction(4, 5), 2, tile_sets=3),
        expected,
    )
