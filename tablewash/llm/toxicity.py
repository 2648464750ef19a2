"""Toxicity scoring that is robust to obfuscated spellings.

Each text is first deobfuscated by :mod:`tablewash.llm.deobfuscation`, then scored by how many of its
words match a lexicon of words and stems. The lexicon is learned from labelled texts that are
deobfuscated the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import to_strings
from tablewash.llm.character_model import CharacterModel
from tablewash.llm.deobfuscation import Deobfuscator
from tablewash.llm.documents import evaluate_once
from tablewash.llm.lexicon import Lexicon, RestoredWords
from tablewash.llm.tasks import map_texts, text_slices
from tablewash.llm.words import split_words
from tablewash.sources.scratch import Scratch

_MIN_TOXIC_DOCS = 2
_MIN_PRECISION = 0.3
_MAX_CANDIDATE_TERMS = 20_000


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores toxicity using a character model for deobfuscation and a lexicon of toxic terms."""

    characters: CharacterModel
    lexicon: Lexicon

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled_docs: int = 20_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> Self:
        """Fit the character model on all documents and the lexicon on the labelled ones.

        Args:
            labels: Document ids with a label that is 1 or true for toxic documents. Rows with a null id or
                label are ignored, and the highest label is used if an id has several. If there are no
                toxic examples, no text scores above 0.5.
            max_labelled_docs: Maximum number of labels to train on, sampled by id hash. This bounds both the
                broadcast side of the join to the texts and the data collected to fit the lexicon.
        """
        char_model = CharacterModel.fit(docs, text_column)
        sampled_labels = (
            labels.select(
                column(id_column).alias("id"),
                column(label_column).cast("boolean").alias("toxic"),
            )
            .dropna()
            .groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("id"))
            .limit(max_labelled_docs)
        )
        texts = docs.select(
            column(id_column).alias("id"),
            column(text_column).cast("string").alias("text"),
        )
        examples = _deduplicate_examples(texts.join(F.broadcast(sampled_labels), "id"))
        with Scratch(docs.sparkSession, "examples") as scratch:
            deobfuscated = cls(char_model, Lexicon()).restore(F.col("text"))
            return cls(
                char_model,
                _learn_lexicon(
                    scratch, examples.select(deobfuscated.alias("text"), "toxic")
                ),
            )

    def restore(self, text: Column) -> Column:
        """Lowercase and deobfuscate the text. Null becomes an empty string."""
        return map_texts(
            partial(_restore_batch, scorer=self._shared()),
            "string",
            text.cast("string"),
        )

    def score(self, text: Column) -> Column:
        """Return the estimated probability that the text is toxic.

        Texts are never truncated. Null is treated as empty and scores the same as any text with no toxic
        words. The score depends only on the text and needs no shuffle, so other columns, duplicate rows
        and empty DataFrames need no special handling.
        """
        return map_texts(
            partial(_score_batch, scorer=self._shared()), "double", text.cast("string")
        )

    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self)

    @cached_property
    def deobfuscator(self) -> Deobfuscator:
        """The deobfuscator, created lazily for each worker's copy of the scorer."""
        return Deobfuscator(self.characters)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and word-trigram MinHash.

    Otherwise, every rare word in a heavily duplicated text would appear predictive.
    """

    def min_hash(words: Column) -> Column:
        return F.array_min(
            F.transform(
                words, lambda word, i: F.xxhash64(word, F.slice(words, i + 2, 2))
            )
        )

    grouped = examples.groupBy(
        "toxic", evaluate_once(split_words(F.col("text")), min_hash).alias("min_hash")
    )
    return grouped.agg(F.min_by("text", "id").alias("text"))


def _restore_batch(texts: pa.Array, scorer: Broadcast) -> pa.Array:
    return pa.array(scorer.value.deobfuscator.restore(to_strings(texts)), pa.string())


def _score_batch(texts: pa.Array, scorer: Broadcast) -> pa.Array:
    return pa.array(
        scorer.value.lexicon.probabilities(RestoredWords(_restore_batch(texts, scorer)))
    )


def _learn_lexicon(scratch: Scratch, examples: DataFrame) -> Lexicon:
    """Count terms by class in Spark and fit the lexicon, collecting only occurrences of likely toxic terms."""
    examples = scratch.store(examples)
    counts = examples.mapInArrow(
        _count_terms, "term string, uses bigint, toxic_uses bigint, toxic_docs bigint"
    )
    totals = counts.groupBy("term").sum().toDF(*counts.columns)
    precision = F.col("toxic_uses") / (F.col("uses") + 1)
    candidates = totals.filter(
        (F.col("toxic_docs") >= _MIN_TOXIC_DOCS) & (precision > _MIN_PRECISION)
    )
    # If several terms match the same words, the first is selected. Prefer the longest stem, which also
    # covers inflections but matches few unrelated words.
    tie_breakers = F.col("term").endswith(" "), F.length("term").desc(), "term"
    ranked = candidates.orderBy(
        (F.col("toxic_docs") * precision**2).desc(), *tie_breakers
    )
    terms = pa.array(
        [row.term for row in ranked.take(_MAX_CANDIDATE_TERMS)], pa.string()
    )
    schema = "toxic boolean, n_words bigint, words array<bigint>, terms array<int>"
    return Lexicon.fit(
        terms, examples.mapInArrow(partial(_find_terms, terms=terms), schema).toArrow()
    )


def _example_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[RestoredWords, pa.Array]]:
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            yield RestoredWords(batch["text"][start:end]), batch["toxic"][start:end]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, labels in _example_slices(batches):
        terms = pc.unique(words.terms).drop_null()
        doc_indices, _, term_ids = words.uses(terms)
        is_toxic = labels.to_numpy(zero_copy_only=False)[doc_indices]
        toxic_doc_term_ids = (
            np.unique_counts((doc_indices << 32 | term_ids)[is_toxic]).values
            & 0xFFFFFFFF
        )
        ids_by_metric = {
            "uses": term_ids,
            "toxic_uses": term_ids[is_toxic],
            "toxic_docs": toxic_doc_term_ids,
        }
        counts = {
            name: np.bincount(ids, minlength=len(terms))
            for name, ids in ids_by_metric.items()
        }
        yield pa.record_batch({"term": terms, **counts})


def _find_terms(
    batches: Iterator[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for words, labels in _example_slices(batches):
        yield pa.record_batch({"toxic": labels, **words.summary(terms)})
