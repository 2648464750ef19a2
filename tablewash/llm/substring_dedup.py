"""Substring deduplication: remove passages that appear in an earlier document, using window doubling.

A long window can only be a duplicate if all the shorter windows inside it are. The search therefore
starts with short windows, keeps only the passages made up of duplicates, and repeats on those with
twice the window length. Each pass reads only the previous pass's output. It stops when no candidates
remain or at the target length, since any longer duplicate is a run of duplicates of that length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import to_byte_strings, find_runs, to_structs
from tablewash.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    sum_text_bytes,
    unique_column_name,
    with_struct_fields,
    join_doc_results,
)
from tablewash.llm.tally import (
    BLOCK_BYTES,
    Block,
    Aggregator,
    block_count,
    saturating_sum,
    tally,
)
from tablewash.llm.tasks import map_texts
from tablewash.llm.words import Words
from tablewash.sources.scratch import Scratch, materialize

_PASSAGE_SCHEMA = "rank bigint, variant bigint, start bigint, text binary"
_SPAN_SCHEMA = "rank bigint, variant bigint, start bigint, end bigint"

_OCCURRENCES = Aggregator(saturating_sum, np.uint8)
_FIRST_DOCUMENT = Aggregator(np.minimum.reduceat, np.int64, check_type=np.uint64)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    first_window: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Windows are matched against the original input, before any removal. Words are compared exactly,
    ignoring the whitespace between them. Duplicates within a single document are retained. The final pass
    compares 64-bit hashes in buckets of roughly a million windows: about one false match in 10^13 windows.

    Args:
        first_window: Initial window length for doubling. The last step is capped at ``window``.
        block_bytes: Bytes of text a task processes at a time. Memory usage is about thirty times this value.

    Returns:
        Every input row, with the deduplicated text, ``n_words`` (before removal) and ``n_removed``,
        which overwrite columns of the same name. Remaining passages are joined by a newline if the gap
        contained one, otherwise by a space. Texts with nothing removed are unchanged, including null and
        empty ones, and long texts are not truncated. Null ids sort last. Rows that share an id, such as
        duplicate rows, are not deduplicated against each other. Empty input produces an empty DataFrame.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window needs at least one word")
    spans = _find_duplicate_spans(
        select_keyed_texts(docs, id_column, text_column),
        window,
        first_window,
        block_bytes,
    )
    spans_column = unique_column_name(docs, "spans")
    with_spans = join_doc_results(
        docs,
        spans,
        id_column,
        text_column,
        lambda result: {spans_column: result["spans"]},
    )
    text = column(text_column).cast("string")
    deduplicated = map_texts(
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
        text,
        F.col(spans_column),
    )
    return with_struct_fields(with_spans, deduplicated, {"text": text_column}).drop(
        spans_column
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, length: int, block_bytes: int
) -> DataFrame:
    """Return ``spans``, the possibly overlapping word index ranges to remove, for each affected document."""
    passages = texts.withColumn("start", F.lit(0).cast("bigint"))
    n_bytes = texts.select(sum_text_bytes()).first()[0]
    with Scratch(texts.sparkSession, "passages") as scratch:
        superseded = []
        while n_bytes and length < window:
            filter_factory = partial(_CandidateFilter, length=length, window=window)
            candidates = tally(
                passages,
                block_count(texts, n_bytes, block_bytes),
                filter_factory,
                _OCCURRENCES,
                _PASSAGE_SCHEMA,
            )
            passages, metrics = scratch.store_observed(
                candidates, size=sum_text_bytes()
            )
            scratch.discard(*superseded)
            superseded, n_bytes, length = [passages], metrics["size"], 2 * length

        marker_factory = partial(_DuplicateMarker, length=window)
        spans = tally(
            passages,
            block_count(texts, n_bytes, block_bytes),
            marker_factory,
            _FIRST_DOCUMENT,
            _SPAN_SCHEMA,
        )
        return materialize(
            spans.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            ),
            "spans",
        )


class _WindowBlock(Block):
    """A block of passages keyed by the fingerprints of all word windows of a given length."""

    def __init__(self, passages: pa.Table, length: int) -> None:
        self._passages, self._length = passages, length
        self._words = Words(to_byte_strings(passages["text"]))
        self._starts = self._words.window_starts(length)
        self.keys = self._words.fingerprints(self._starts, length)

    def _covered(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges covered by runs of selected windows. Runs do not cross passage boundaries."""
        starts = self._starts[mask]
        positions = starts + self._words.owners[starts]
        is_run_start = np.diff(positions, prepend=-2) > 1
        return starts[is_run_start], starts[np.roll(is_run_start, -1)] + self._length

    def _located(self, word_indices: np.ndarray) -> pa.Table:
        """Return each word's document key and its index within that document as ``start``."""
        row_ids = self._words.owners[word_indices]
        starts = (
            self._passages["start"].to_numpy()[row_ids]
            + word_indices
            - self._words.offsets[row_ids]
        )
        return (
            self._passages.select(DOC_KEY_COLUMNS)
            .take(row_ids)
            .append_column("start", pa.array(starts))
        )


class _CandidateFilter(_WindowBlock):
    """Intermediate pass that keeps runs of duplicate windows long enough to contain a target-length window."""

    def __init__(self, passages: pa.Table, length: int, window: int) -> None:
        super().__init__(passages, length)
        self._window = window
        self.values = np.ones(len(self.keys), np.uint8)

    def conclude(self, totals: np.ndarray) -> pa.Table:
        starts, ends = self._covered(totals > 1)
        long_enough = ends - starts >= self._window
        starts = starts[long_enough]
        ends = ends[long_enough]
        texts = pa.array(
            map(self._words.passage, starts.tolist(), ends.tolist()), pa.binary()
        )
        return self._located(starts).append_column("text", texts)


class _DuplicateMarker(_WindowBlock):
    """Final pass that finds the first document containing each window and marks the window in all later ones."""

    def __init__(self, passages: pa.Table, length: int) -> None:
        super().__init__(passages, length)
        self.values = passages["rank"].to_numpy()[self._words.owners[self._starts]]

    def checks(self, indices: np.ndarray) -> np.ndarray:
        return self._words.fingerprints(self._starts[indices], self._length, seed=1)

    def conclude(self, totals: np.ndarray) -> pa.Table:
        starts, ends = self._covered(totals < self.values)
        spans = self._located(starts)
        return spans.append_column(
            "end", pa.array(spans["start"].to_numpy() + ends - starts)
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    output_texts = to_byte_strings(texts)
    words = Words(output_texts)
    row_ids = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            words.offsets[row_ids] + bounds.to_numpy(), minlength=len(words.owners) + 1
        )
        for bounds in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    for row_id in np.unique(row_ids).tolist():
        offset, parts, previous_end = words.offsets[row_id], [], 0
        for start, end in zip(
            *(
                offset + bounds
                for bounds in find_runs(~is_removed[offset : words.offsets[row_id + 1]])
            )
        ):
            if parts:
                parts.append(
                    b"\n" if words.line_break_between(previous_end - 1, start) else b" "
                )
            parts.append(words.passage(start, end))
            previous_end = end
        output_texts[row_id] = b"".join(parts)

    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return to_structs(
        text=pa.array(output_texts, pa.binary(), mask=is_null).view(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(words.owners[is_removed], minlength=len(texts)),
    )
