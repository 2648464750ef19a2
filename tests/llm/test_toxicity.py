"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.character_model import SYMBOLS, CharacterModel, count_ngrams
from tablewash.llm.deobfuscation import Deobfuscator
from tablewash.llm.toxicity import ToxicityScorer
from tablewash.sources.memory import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)

NON_TOXIC_WORDS = "a good little boat will sail to the old mill and call at noon with tea for us all".split()
TOXIC_WORDS = ["nitwit", "blockhead", "buffoon", "witless"]


def generate_comment(rng, is_toxic):
    words = rng.choices(NON_TOXIC_WORDS, k=rng.randrange(5, 60)) + rng.sample(
        TOXIC_WORDS, 2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


CORPUS = [
    (doc_id, generate_comment(random.Random(doc_id), doc_id % 5 == 0))
    for doc_id in range(300)
]


def score_texts(spark, scorer, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    return [
        score
        for _, score in sorted(
            docs_df.select("doc_id", scorer.score(F.col("text"))).collect()
        )
    ]


@pytest.fixture(scope="module")
def characters():
    return CharacterModel.from_counts(count_ngrams([text for _, text in CORPUS]))


@pytest.fixture(scope="module")
def scorer(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (260, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*CORPUS, (None, None), (1, "")])
    )
    return ToxicityScorer.fit(
        docs_df,
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
        max_labelled_docs=200,
    )


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("N1TW1T!", "nitwit!"),
        ("b10ckh3@d", "blockhead"),
        ("w!tle$$", "witless"),
        ("buuuffffoooooon", "buffoon"),
        ("nniittwwiitt, niitwit", "nitwit, nitwit"),
        ("a ni twit and a ni.tw.it", "a nitwit and a nitwit"),
        ("the block-head will call", "the blockhead will call"),
        (
            "a good little boat will sail at noon",
            "a good little boat will sail at noon",
        ),
        ("a n i t w i t b.u.f.f.o.o.n, too", "a nitwit buffoon, too"),
        ("n - 1 - t - w - 1 - t and n*twit", "nitwit and nitwit"),
        ("call at 10:30 for $5, mill!!", "call at 10:30 for $5, mill!!"),
    ],
)
def test_deobfuscates_text(characters, disguised, restored):
    assert Deobfuscator(characters).restore(["", disguised, "İ x"]) == [
        "",
        restored,
        "İ x".lower(),
    ]


def test_character_model_is_fitted_on_all_documents(scorer, characters):
    assert np.array_equal(scorer.characters.costs, characters.costs)
    assert np.allclose(
        np.exp(-characters.costs).reshape(-1, SYMBOLS).sum(axis=1), 1, atol=1e-4
    )


def test_obfuscated_insults_score_like_plain_insults_even_at_end_of_long_text(
    spark, scorer
):
    filler = "the old boat " * 100_000
    plain_score, obfuscated_score, long_text_score, clean_score = score_texts(
        spark,
        scorer,
        [
            "you nitwit buffoon",
            "you n17w17 b u f f o o n",
            f"{filler} nitw1t buff00n",
            filler,
        ],
    )
    assert plain_score == obfuscated_score
    assert min(plain_score, long_text_score) > 0.9 > 0.1 > clean_score


def test_edge_case_texts_score_low(spark, scorer):
    [score] = set(score_texts(spark, scorer, [*EDGE_CASE_TEXTS, "x1" * 20_000]))
    assert 0 < score < 0.1
    assert score_texts(spark, scorer, []) == []


@pytest.mark.parametrize("rows, labels", [([], []), (CORPUS[:9], [(1, 0), (2, 0)])])
def test_predicts_non_toxic_when_fitted_without_toxic_examples(spark, rows, labels):
    scorer = ToxicityScorer.fit(
        create_documents_df(spark, rows),
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
    )
    assert score_texts(spark, scorer, ["n1twit"])[0] <= 0.5


def test_query_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir.removesuffix("0.01") + "0.1"
    predictions = dict(
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    confusion_matrix = Counter(
        (label, predictions.get(doc_id))
        for doc_id, label in read_rows(data_dir, "labels", "doc_id", "toxic")
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
