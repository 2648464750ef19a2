import random

import pytest

from tablewash.llm.substring_dedup import remove_repeated_passages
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

pytestmark = pytest.mark.usefixtures("as_if_large")


def brute_force_substring_dedup(rows, window):
    rows = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(rows, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for doc_id, rank, words in rows:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(words), len(removed_indices)


def assert_matches_brute_force(result_df, rows, window):
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, window), key=repr
    )


@pytest.mark.parametrize(
    "window, first_window, fan_out",
    [(13, 4, 100), (8, 1, 100), (3, 4, 100), (13, 7, 2)],
)
def test_matches_brute_force(spark, monkeypatch, window, first_window, fan_out):
    monkeypatch.setattr("tablewash.llm.tally.FAN_OUT", fan_out)
    rng = random.Random(window)
    passages = [generate_text(rng, length) for length in (7, 12, 13, 14, 26, 60)]
    texts = [
        " ".join(
            rng.choice([generate_text(rng, 5), *passages])
            for _ in range(rng.randrange(1, 6))
        )
        for _ in range(60)
    ]
    texts += [
        apply_word_edits(rng, text, 2).replace(" ", rng.choice([" ", "\n", " \t"]))
        for text in texts[:30]
    ]
    texts += [generate_text(rng, 90, vocabulary=2) for _ in range(15)] + [
        "la " * 40
    ] * 2
    rows = assign_random_ids(texts + EDGE_CASE_TEXTS)
    docs_df = create_documents_df(spark, rows)
    result_df = remove_repeated_passages(
        docs_df, window=window, first_window=first_window, block_bytes=4_000
    )
    assert_matches_brute_force(result_df, rows, window)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 20)
    long_text = generate_text(rng, 150_000) + " " + "x" * 300_000
    rows = [(5, passage), (7, passage)] * 2 + [
        (5, f"own {passage}"),
        (None, passage),
        (None, None),
    ]
    rows += [(1, long_text), (2, f"{long_text} end")]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_words",
        "n_removed",
    ]
    assert_matches_brute_force(result_df, rows, 13)


def test_whitespace_around_removed_passages(spark):
    rows = [
        (1, "  a b\tc  "),
        (2, "x\ty a b c\nz"),
        (3, "x a  b c w"),
        (4, "a b c"),
        (5, None),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3, first_window=2
    ).select("doc_id", "text")
    assert_rows(
        result_df, [(1, "  a b\tc  "), (2, "x\ty\nz"), (3, "x w"), (4, ""), (5, None)]
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(random.Random(seed), 30) for seed in range(3)]]
)
def test_nothing_to_remove(spark, texts):
    rows = assign_random_ids(texts)
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows)), rows, 13
    )
