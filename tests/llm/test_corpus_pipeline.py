import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewash.sources.memory import create_small_df
from tablewash.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def create_corpus_df(spark, texts):
    return create_small_df(
        spark,
        [(doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts],
        SCHEMA,
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    story, footer, quote, long_text, *unique_texts = (
        generate_text(rng, num_words)
        for num_words in (200, 8, 60, 50_000, 40, 40, 40, 40)
    )
    texts = [
        (1, f"{story}\n{footer}"),
        (2, f"{unique_texts[0]}\n{footer}!"),
        (3, f"{story} and a few more"),
        (4, story),
    ]
    texts += [
        (5, f"{unique_texts[1]} {quote}"),
        (6, f"{quote} {unique_texts[2]}"),
        (7, "spam " * 50),
        (8, long_text),
    ]
    texts += [
        (None, unique_texts[3]),
        (None, unique_texts[3]),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, texts)).withColumns(
        {"n_words": F.lit("mine"), "n_lines": F.lit("mine")}
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_df = (
            materialize(stage(spark, docs_df, "unused"), "stage"),
            docs_df,
        )
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 6, 8],
        [0, 0, 1, 2, 3, 5, 6, 8],
        [0, 1, 2, 5, 6, 8],
        [0, 1, 2, 5, 6, 8],
    ]

    expected = {
        None: unique_texts[3],
        1: f"{story}\n{footer}",
        2: unique_texts[0],
        5: f"{unique_texts[1]} {quote}",
        6: unique_texts[2],
        8: long_text,
    }
    rows = docs_df.collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    } == set(expected)


@pytest.mark.parametrize("count", [0, 3])
def test_pipeline_end_to_end(spark, tmp_path, count):
    texts = [
        (doc_id, generate_text(random.Random(doc_id), 50)) for doc_id in range(count)
    ]
    create_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((segment.doc_id, segment.sequence_id) for segment in segments) == [
        (doc_id, 0) for doc_id in range(count)
    ]
