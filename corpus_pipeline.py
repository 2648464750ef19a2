"""From raw documents to packed training sequences.

The cheap quality filter runs first, and each deduplication stage reduces the input to the next. Every
stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.documents import rewrite_texts
from tablewash.llm.jaccard_join import JaccardJoin
from tablewash.llm.line_dedup import remove_repeated_lines
from tablewash.llm.quality import drop_low_quality
from tablewash.llm.queries import pack_for_training
from tablewash.llm.substring_dedup import remove_repeated_passages
from tablewash.llm.words import has_word
from tablewash.session import get_session
from tablewash.sources.files import check_no_overlap, check_replaceable
from tablewash.sources.parquet import read_table, write_parquet
from tablewash.sources.scratch import Scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, then drop documents with no words left."""
    return _drop_empty_docs(rewrite_texts(docs, remove_repeated_lines))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words are not clustered."""
    return JaccardJoin().deduplicate(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, then drop documents with no words left."""
    return _drop_empty_docs(rewrite_texts(docs, remove_repeated_passages))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 4,096-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor recomputes at most part of one stage. Only the latest checkpoint is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = Scratch(spark, "corpus")
    stale_dfs = []
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        checkpoints.discard(*stale_dfs)
        stale_dfs = [docs]
    return docs


def _drop_empty_docs(docs: DataFrame) -> DataFrame:
    """Drop documents with no words and recompute ``n_chars`` if the column exists."""
    non_empty_docs = docs.filter(has_word(F.col("text")))
    if "n_chars" not in docs.columns:
        return non_empty_docs
    return non_empty_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the Parquet folder to write")
    options = parser.parse_args()
    spark = get_session("corpus-pipeline")
    check_no_overlap(spark, options.data_dir, options.output)
    check_replaceable(spark, options.output)
    write_parquet(run(spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
