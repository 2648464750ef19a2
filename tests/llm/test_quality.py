import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.quality import drop_low_quality, evaluate_quality
from tablewash.sources.memory import create_small_df
from tests.helpers import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, length, vocab_size).replace(" w0 ", "\n")
        for length in range(40)
        for vocab_size in (1, 2, 3)
    ]
    repeated_passage = generate_text(rng, 15)
    text_at_threshold = (
        f"{repeated_passage} {generate_text(rng, 70)} {repeated_passage}"
    )
    rows = assign_random_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "a|b <c>\n \n \na|b <c>\na|b <c>\r",
            text_at_threshold,
            generate_text(rng, 60_000) * 3,
        ]
    )
    metrics_df = evaluate_quality(create_documents_df(spark, rows), by=[]).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows(
        metrics_df,
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, as_if_large):
    rng = random.Random(1)

    def generate_delimited_text():
        return generate_text(rng, 30).replace(" ", "| ")

    baseline_rows = [(0, generate_text(rng, 30), "en", "news") for _ in range(600)] + [
        (0, generate_delimited_text(), "en", None) for _ in range(60)
    ]
    baseline_rows += [(0, generate_delimited_text(), None, "data") for _ in range(60)]
    edge_case_rows = [
        (1, generate_delimited_text(), "en", "news"),
        (2, generate_delimited_text(), "en", "tiny"),
        (3, generate_delimited_text(), None, "tiny"),
    ]
    edge_case_rows += [
        (4, generate_delimited_text(), "rare", "data"),
        (5, generate_text(rng, 30), "rare", "data"),
        (6, "too short", "xx", "xx"),
    ]
    evaluated_df = evaluate_quality(
        create_small_df(spark, baseline_rows + edge_case_rows, SCHEMA)
    )
    result_df = evaluated_df.select(
        "doc_id", "kept", F.array_contains("out_of_range", "symbols")
    ).distinct()
    expected_kept = [(doc_id, True, False) for doc_id in (0, 3, 5)]
    assert_rows(
        result_df,
        [
            *expected_kept,
            (1, False, True),
            (2, False, True),
            (4, False, True),
            (6, False, False),
        ],
    )


def test_filter_handles_edge_case_rows_and_preserves_conflicting_columns(spark):
    clean_rows = [(None, generate_text(random.Random(2), 30), None, None)] * 2
    docs_df = create_small_df(
        spark, clean_rows + [(1, text, "en", "a") for text in EDGE_CASE_TEXTS], SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit("mine")}
    )
    assert_rows(
        drop_low_quality(docs_df),
        [(*row, *["mine"] * (len(CONFLICTING_COLUMN_NAMES) + 2)) for row in clean_rows],
    )
    assert drop_low_quality(docs_df.limit(0)).collect() == []


def test_query_on_sample_data_keeps_clean_and_rejects_low_quality_documents(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    labelled = [
        (label, results_by_id[doc_id])
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
