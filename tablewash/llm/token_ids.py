"""Executor-side encoding of full texts to token ids using the ``tokenizers`` library."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewash.llm.arrays import from_blobs, sizes_to_offsets, to_strings, to_blobs
from tablewash.llm.words import hash_ranges

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512


class TextEncoder:
    """Encodes batches of texts without adding special tokens, truncating or padding.

    With ``by_word``, each distinct word is encoded once and its token ids are cached, which is several
    times faster. This is only correct for tokenizers that drop whitespace and never merge across it.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Word cache, sorted by hash. An Arrow record batch uses a quarter of the memory of a dict.
        empty_word = pa.array([""])
        self._known = pa.record_batch(
            {"hash": _hashes(empty_word), "word": empty_word, "ids": [b""]}
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in to_strings(texts)
            )
            return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = from_blobs(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), ID_TYPE
        )
        return np.split(
            ids, offsets[sizes_to_offsets(words.value_lengths().to_numpy())[1:-1]]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        Frequent words are seen early, so a full cache stops growing instead of evicting entries.
        """
        hashes, cache = _hashes(words), self._known
        indices = np.minimum(
            np.searchsorted(cache["hash"].to_numpy(), hashes), len(cache) - 1
        )
        is_miss = pc.not_equal(cache["word"].take(indices), words)
        misses = pa.record_batch({"hash": hashes, "word": words}).filter(is_miss)
        misses = misses.append_column("ids", self._encode_words(misses["word"]))
        if cache.nbytes < _MAX_CACHE_BYTES:
            merged = pa.concat_batches([cache, misses])
            self._known = merged.take(
                np.argsort(merged["hash"].to_numpy(), kind="stable")
            )
            pa.default_memory_pool().release_unused()
        return pc.replace_with_mask(cache["ids"].take(indices), is_miss, misses["ids"])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = to_strings(words[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
            chunks.append(to_blobs(np.array(encoding.ids, ID_TYPE), offsets))
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = from_blobs(pc.binary_join_element_wise(words, "", " "), np.uint8)
    return hash_ranges(data.tobytes(), offsets[:-1], offsets[1:])


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return this Python worker's encoder, cached across tasks."""
    return TextEncoder(definition, by_word)
