"""Toxicity scoring based on matches against a small learned lexicon of words and stems."""

from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import sizes_to_offsets, expand_groups, to_lists, whole
from tablewash.llm.words import normalize_letters

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A toxic example is fully covered once this many of its words match.
_SUFFICIENT_MATCHES = 16
# Minimum gain to select a term, per toxic example, because larger samples have more spurious matches.
_MIN_GAIN = 0.0008
_FEW_EXAMPLES = 30
_MAX_TERMS = 2_000
_RIDGE = 0.05


class RestoredWords:
    """Distinct normalized words per text in a batch. A word's terms are its stems and itself plus a trailing space."""

    def __init__(self, texts: pa.Array) -> None:
        words = pc.ascii_split_whitespace(normalize_letters(texts))
        encoded = words.flatten().dictionary_encode()
        vocabulary_size = max(len(encoded.dictionary), 1)
        pair_keys = (
            words.value_parent_indices().to_numpy() * vocabulary_size
            + encoded.indices.to_numpy()
        )
        self._owners, self._words = np.divmod(
            np.unique_counts(pair_keys).values, vocabulary_size
        )
        self.n_words = np.bincount(self._owners, minlength=len(texts))

        lengths = pc.utf8_length(encoded.dictionary)
        stems = [
            pc.if_else(
                pc.greater_equal(lengths, length),
                pc.utf8_slice_codeunits(encoded.dictionary, 0, length),
                None,
            )
            for length in _STEM_LENGTHS
        ]
        self.terms = pa.concat_arrays(
            [pc.binary_join_element_wise(encoded.dictionary, "", " "), *stems]
        )

    def uses(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word index within the text and term index of every match, ordered by text."""
        term_ids = (
            pc.index_in(self.terms, terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(_STEM_LENGTHS) + 1, -1)
            .T
        )
        matched_words = np.flatnonzero((term_ids >= 0).any(axis=1)[self._words])
        rows, cols = np.nonzero(term_ids[self._words[matched_words]] >= 0)
        word_idx = matched_words[rows]
        doc_idx = self._owners[word_idx]
        return (
            doc_idx,
            word_idx - sizes_to_offsets(self.n_words)[doc_idx],
            term_ids[self._words[word_idx], cols],
        )

    def summary(self, terms: pa.Array) -> dict[str, pa.Array]:
        """Return the per-text inputs for :meth:`Lexicon.fit`: ``n_words`` and the matched ``words`` and ``terms``."""
        doc_idx, words, ids = self.uses(terms)
        offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(self.n_words)))
        return {
            "n_words": pa.array(self.n_words),
            "words": to_lists(words, offsets),
            "terms": to_lists(ids, offsets),
        }


@dataclass(frozen=True)
class Lexicon:
    """A term list and a logistic regression on the count and percentage of a text's distinct words that match it."""

    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @classmethod
    def fit(cls, candidates: pa.Array, examples: pa.Table) -> Self:
        """Train on the ``toxic`` label and the :meth:`RestoredWords.summary` columns of each example."""
        labels = examples["toxic"].to_numpy()
        doc_idx, _ = expand_groups(whole(examples["terms"]).value_lengths().to_numpy())
        positions, term_ids = (
            whole(examples[name]).flatten().to_numpy() for name in ("words", "terms")
        )
        word_idx = sizes_to_offsets(examples["n_words"].to_numpy())[doc_idx] + positions
        selected = _select_terms(labels, doc_idx, word_idx, term_ids, len(candidates))
        in_lexicon = np.isin(term_ids, selected)
        features = _build_features(
            doc_idx[in_lexicon], positions[in_lexicon], examples["n_words"].to_numpy()
        )
        return cls(
            candidates.take(np.array(selected, np.int64)).to_pylist(),
            _fit_logistic_regression(features, labels),
        )

    def probabilities(self, words: RestoredWords) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        doc_idx, positions, _ = words.uses(pa.array(self.terms, pa.string()))
        return _sigmoid(
            _build_features(doc_idx, positions, words.n_words) @ self.weights
        )


def _select_terms(
    labels: np.ndarray,
    doc_idx: np.ndarray,
    word_idx: np.ndarray,
    terms: np.ndarray,
    n_terms: int,
) -> list[int]:
    """Greedily select the terms with the highest marginal coverage of the toxic examples.

    A benign word that only co-occurs with offensive words, in a few toxic texts or in many near-duplicates
    of one, adds no coverage once those words are selected. It is excluded however skewed its counts are.
    Each term is scored only on words that no selected term matches; otherwise a short stem would be
    credited with the matches of a longer one.
    """
    remaining = _SUFFICIENT_MATCHES * labels
    selected = []
    while len(terms) and len(selected) < _MAX_TERMS:
        precision = np.bincount(terms, labels[doc_idx], n_terms) / (
            np.bincount(terms, minlength=n_terms) + 1
        )
        pair_keys, match_counts = np.unique_counts(
            (doc_idx * n_terms + terms)[remaining[doc_idx] > 0]
        )
        pair_docs, pair_terms = np.divmod(pair_keys, n_terms)
        coverage = (
            np.minimum(match_counts, remaining[pair_docs])
            * remaining[pair_docs]
            / _SUFFICIENT_MATCHES**2
        )
        gains = np.bincount(pair_terms, coverage, n_terms) * precision**2
        if gains.max() < _MIN_GAIN * (labels.sum() + _FEW_EXAMPLES):
            break
        selected.append(int(gains.argmax()))
        remaining -= np.bincount(doc_idx[terms == selected[-1]], minlength=len(labels))
        unmatched = ~np.isin(word_idx, word_idx[terms == selected[-1]])
        doc_idx = doc_idx[unmatched]
        word_idx = word_idx[unmatched]
        terms = terms[unmatched]
    return selected


def _build_features(
    doc_idx: np.ndarray, positions: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    match_counts = np.bincount(
        np.unique_counts(doc_idx << 32 | positions).values >> 32, minlength=len(n_words)
    )
    match_percent = 100 * match_counts / np.maximum(n_words, 1)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(match_counts), np.log1p(match_percent)]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit with Newton's method. A small L2 penalty keeps the weights finite when the classes are separable."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + _RIDGE * weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
