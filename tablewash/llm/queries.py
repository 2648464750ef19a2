"""Queries that run each corpus operator with production settings on a full table in a data directory.

These queries report texts and token ids as digests; the underlying operators return them in full.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.byte_bpe import ByteBpe
from tablewash.llm.html_extraction import extract_main_text
from tablewash.llm.jaccard_join import JaccardJoin
from tablewash.llm.language_id import LanguageIdentifier
from tablewash.llm.line_dedup import remove_repeated_lines
from tablewash.llm.nearest_neighbours import PermutationIndex
from tablewash.llm.packing import pack_documents
from tablewash.llm.quality import evaluate_quality
from tablewash.llm.substring_dedup import remove_repeated_passages
from tablewash.llm.toxicity import ToxicityScorer
from tablewash.llm.words import split_words
from tablewash.sources.parquet import read_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    remaining_text = F.array_join(split_words(F.col("text")), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking at Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin().components(_read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_rank_file(
        spark, _resolve_tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE)
    )
    tokenized = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it meets the thresholds for its language and source."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("out_of_range", ",").alias("reasons"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in a training sequence of at most 4,096 tokens."""
    return pack_for_training(_read_texts(spark, data_dir), tokenizer_dir)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences using the word-level tokenizer."""
    path = _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    return pack_documents(docs, path, end_id=END_OF_DOCUMENT_ID, by_word=True)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by best compression, and flag predictions with too small a margin.

    A quarter of the documents are held out from training so that accuracy can be measured on them.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(2, folds=4)
    )
    prediction = LanguageIdentifier.fit(docs.filter(~F.col("held_out"))).identify(
        F.col("text")
    )
    return docs.select("doc_id", "held_out", prediction.alias("verdict")).select(
        "doc_id",
        "held_out",
        F.col("verdict.best").alias("lang_pred"),
        "verdict.score",
        "verdict.margin",
        (F.col("verdict.language") != F.col("verdict.best")).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    text = extract_main_text(F.col("html")).alias("text")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. A third of the labels are held out from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(1, folds=3)
    scorer = ToxicityScorer.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select("doc_id", held_out, scorer.score(F.col("text")).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines; return each document's text and removed line count."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), neighbours=20
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(directory: str | None, name: str) -> str:
    """Return the path of a file in ``directory``, defaulting to ``TOKENIZER_DIR`` on the submitting machine."""
    return (
        f"{directory}/{name}"
        if directory
        else f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )
