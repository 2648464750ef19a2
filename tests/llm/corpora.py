"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablewash.sources.memory import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\n\nx\n",
    "naïve 語 🙂 joined still",
    "nul\0byte",
]

# Names that collide with the operators' internal helper columns.
CONFLICTING_COLUMN_NAMES = [
    "rank",
    "variant",
    "block",
    "finding",
    "Fields",
    "spans",
    "key",
    "row",
    "counts",
    "document",
    "id",
    "a.b`c",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, vocabulary=5_000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_word_edits(rng, text, num_edits):
    """Apply random word substitutions, deletions and insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"e{rng.randrange(50)}"] * (
            rng.randrange(2) or len(words) == 1
        )
    return " ".join(words)


def assign_random_ids(texts, seed=0):
    """Pair each text with a unique random ID, which may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
