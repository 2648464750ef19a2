import random
import zlib
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.language_id import LanguageIdentifier
from tablewash.sources.memory import create_small_df
from tests.llm.corpora import create_documents_df, read_rows, with_conflicting_columns

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "tu", "mi", "ro", "ne"],
    "zh": ["zhö", "bel", "wyn", "ßig", "quá"],
}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def fit(spark, rows, **options):
    training_df = create_small_df(spark, rows, "text string, lang string")
    return LanguageIdentifier.fit(with_conflicting_columns(training_df), **options)


def predict_languages(spark, model, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs_df.select("doc_id", model.identify(F.col("text"))).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 40, seed), language)
        for seed, language in enumerate(["zh", "zh", "ka"] * 40)
    ]
    return fit(
        spark,
        [*rows, *rows[:9], (None, "xx"), ("42", "yy"), ("unlabelled", None)],
        docs_per_language=30,
    )


def test_fit_skips_languages_without_usable_text(model):
    assert list(model.dictionaries) == ["zh", "ka"]


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(spark, model):
    mostly_ka = (
        f"{generate_language_text('zh', 2_000)} {generate_language_text('ka', 100_000)}"
    )
    texts = [
        generate_language_text("ka", 8),
        generate_language_text("ka", 8),
        generate_language_text("ka", 8).upper().replace(" ", "!! "),
        mostly_ka,
        generate_language_text("zh", 8),
    ]
    predictions = predict_languages(spark, model, texts)
    assert [prediction.language for prediction in predictions] == ["ka"] * 4 + ["zh"]
    assert all(0.99 < prediction.score <= 1 for prediction in predictions)


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, model):
    tied_prediction, *non_alpha_predictions = predict_languages(
        spark, model, ["語", None, "", " 12 + 3 \n"]
    )
    assert tuple(tied_prediction) == ("und", "zh", 0.0, 0.5)
    assert {tuple(prediction) for prediction in non_alpha_predictions} == {
        ("und", "und", 0.0, 0.0)
    }
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize("rows, language", [([], "und"), ([("katu", "ka")], "ka")])
def test_fewer_than_two_languages(spark, rows, language):
    assert predict_languages(spark, fit(spark, rows), ["miro"])[0].language == language


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id]
            for row in rows
            if row.held_out and not row.rejected
        )
        >= 0.995
    )
