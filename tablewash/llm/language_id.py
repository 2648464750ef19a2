"""Compression-based language identification: a text compresses best with its own language's dictionary."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import to_byte_strings, to_structs
from tablewash.llm.tasks import map_texts
from tablewash.llm.words import normalize_letters

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Larger chunks would compress mostly against their own content, weakening the signal from the dictionary.
_CHUNK_BYTES = 4_096
# Softmax temperature: saving this many bytes over the runner-up multiplies a language's odds by e.
_BYTES_PER_NAT = 1.5
_MAX_WORD_BYTES = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one raw-content zstandard dictionary per language, most common language first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        docs_per_language: int = 4_000,
        dictionary_bytes: int = 128 << 10,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> Self:
        """Train on rows with a language label and at least one letter. If there are none, every prediction is ``und``.

        Each dictionary holds the words with the highest document frequency in its language's sample, with the
        most frequent last, where matches are cheapest to encode. About ``docs_per_language`` texts per language
        are sampled by hash and deduplicated. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        valid_df = labelled.select(
            column(language_column).cast("string").alias("language"),
            column(text_column).cast("string").alias("text"),
        ).filter(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
        counts = dict(
            valid_df.groupBy("language")
            .count()
            .orderBy(F.desc("count"), "language")
            .take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} holds more than {MAX_LANGUAGES} different languages"
            )
        if not counts:
            return cls({})

        doc_count = F.create_map(
            *(F.lit(item) for entry in counts.items() for item in entry)
        )[F.col("language")]
        sample_df = valid_df.filter(
            F.pmod(F.xxhash64("text"), doc_count) < docs_per_language
        ).distinct()
        contents = dict(_train_dictionaries(sample_df, dictionary_bytes).collect())
        return cls(
            {
                language: f" {contents.get(language, '')} ".encode()
                for language in counts
            }
        )

    def identify(self, text: Column, min_margin: float = 0.03) -> Column:
        """Predict the language of the full text, normalized to lowercase letters. Uses no other column and no shuffle.

        Returns:
            A struct. ``best`` is the language with the smallest compressed size; ties go to the more common one.
            ``margin`` is the fraction saved relative to the runner-up, and ``score``, from 0 to 1, increases
            with the bytes saved. ``language`` is ``best``, or ``und`` if the margin is below ``min_margin``.
            For null text or text without letters, both are ``und`` and the margin and score are 0.
        """
        model = SparkSession.active().sparkContext.broadcast(self.dictionaries)
        classify = partial(_classify, model=model, min_margin=min_margin)
        return map_texts(
            classify,
            "language string, best string, margin double, score double",
            text.cast("string"),
        )


def _train_dictionaries(df: DataFrame, max_bytes: int) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    words_df = df.select("language", F.explode(words).alias("word")).filter(
        F.octet_length("word") <= _MAX_WORD_BYTES
    )
    frequency_window = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    words_rarest_first = F.sort_array(
        F.collect_list(F.struct("bytes_so_far", "word")), asc=False
    )
    return (
        words_df.groupBy("language", "word")
        .count()
        .withColumn(
            "bytes_so_far", F.sum(F.octet_length("word") + 1).over(frequency_window)
        )
        .filter(F.col("bytes_so_far") <= max_bytes)
        .groupBy("language")
        .agg(F.array_join(words_rarest_first["word"], " "))
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(texts: pa.Array, model: Broadcast, min_margin: float) -> pa.StructArray:
    normalized = normalize_letters(texts)
    padded = [b" " + text + b" " for text in to_byte_strings(normalized)]
    # The last column is the undetermined label; it also acts as the runner-up when there is only one language.
    labels = pa.array([*model.value, UNDETERMINED])
    sizes = np.full(
        (len(texts), max(len(labels), 2)), np.finfo(np.float32).max, np.float64
    )
    for language_idx, compressor in enumerate(
        map(_build_compressor, model.value.values())
    ):
        sizes[:, language_idx] = [
            sum(
                len(compressor.compress(text[i : i + _CHUNK_BYTES]))
                for i in range(0, len(text), _CHUNK_BYTES)
            )
            for text in padded
        ]

    can_classify = pc.match_substring_regex(normalized, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.value)
    best_size, runner_up_size = np.partition(sizes, 1, axis=1)[:, :2].T
    best_idx = np.where(can_classify, sizes.argmin(axis=1), len(labels) - 1)
    margins = can_classify * (1 - best_size / runner_up_size)
    return to_structs(
        language=labels.take(
            np.where(margins >= min_margin, best_idx, len(labels) - 1)
        ),
        best=labels.take(best_idx),
        margin=margins,
        score=can_classify
        / np.exp((best_size[:, None] - sizes) / _BYTES_PER_NAT).sum(axis=1),
    )
