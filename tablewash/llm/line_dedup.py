"""Corpus-wide line deduplication by exact match and edit distance.

Exact duplicates are found first, by hash. The distinct lines then go through a segment-partition
join (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line allowed k edits is split into k + 1 segments,
so at least one segment is unchanged. Segments are indexed by line length and segment number, and each
line probes the indexes for equal and slightly shorter lengths with the few substrings that could
match a segment. Only lines in a candidate pair are shuffled for verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import (
    code_points,
    mix64,
    sizes_to_offsets,
    expand_groups,
    to_strings,
)
from tablewash.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    evaluate_once,
    sum_text_bytes,
    join_doc_results,
)
from tablewash.llm.edit_distance import (
    bigram_sketches,
    is_within_distance,
    may_be_within_distance,
)
from tablewash.llm.tally import (
    BLOCK_BYTES,
    Block,
    Aggregator,
    block_count,
    saturating_sum,
    tally,
)
from tablewash.llm.tasks import SLICE_BYTES, bounded_slices, rebatch_by_key
from tablewash.llm.words import has_word
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import Scratch, materialize

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_LINE_KEY_SCHEMA = "rank bigint, variant bigint, line_no int"
_TILE_ENTRY_SCHEMA = f"{_LINE_KEY_SCHEMA}, line string, tile bigint, role tinyint"
_SEGMENT_PROBE_COUNTS = Aggregator(saturating_sum, np.dtype((np.uint32, 2)))

_INDEXED, _PROBING = 1, 2
_WHITE_SPACE = " \t\n\v\f\r"
_PAIR_BATCH_SIZE = 1 << 18


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 3,
    min_chars: int = 10,
    min_near_chars: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    tile_lines: int = 1_024,
) -> DataFrame:
    """Remove each line that equals an earlier line, or is within ``max_edits`` character edits of one.

    Lines are split on ``\\n`` and ordered by document id, then by line number.
    Each line is compared against the original input, even if the earlier line is itself removed.

    Args:
        min_chars: Shorter lines with no letter or digit are always kept, as are blank lines, so a closing brace
            is not treated as boilerplate. Lines with a letter or digit are deduplicated at any length.
        min_near_chars: Minimum length for the full ``max_edits``. Below it, the limit scales with the shorter
            line's length, rounded down: by default one edit per ten characters, so "Yes." does not match "No.".
        block_bytes: Bytes of text a task processes at a time. Memory usage is about 30 times this value.
        tile_lines: Longer posting lists are split into tiles of this many lines per side and verified in parallel.

    Returns:
        Every input row with its deduplicated text, plus ``n_lines`` (original count), ``n_exact_lines`` and
        ``n_near_lines`` (removed counts), which overwrite columns of the same name. Null and empty texts have
        no lines and are unchanged; a text with every line removed becomes empty. Lines are compared without
        truncation. Null ids sort last, different texts with the same id are ordered by hash,
        and duplicate rows all get the same result. Empty input returns an empty DataFrame.
    """
    if not 0 <= max_edits < min_near_chars or min_chars > min_near_chars:
        raise ValueError(
            "min_near_chars must exceed max_edits and be at least min_chars"
        )
    texts = select_keyed_texts(docs, id_column, text_column)
    budget = _EditBudget(max_edits, min_near_chars)
    with Scratch(docs.sparkSession, "lines") as scratch:
        exact_dups = scratch.store(
            _collect_line_numbers(
                _find_exact_duplicates(scratch, texts, min_chars), "exact"
            )
        )
        n_blocks = block_count(
            texts, texts.select(sum_text_bytes()).first()[0], block_bytes
        )
        make_block = partial(
            _SegmentBlock, budget=budget, min_chars=min_chars, tile_lines=tile_lines
        )
        entries = tally(
            texts.unionByName(exact_dups, True),
            n_blocks,
            make_block,
            _SEGMENT_PROBE_COUNTS,
            _TILE_ENTRY_SCHEMA,
        )
        tiles = entries.repartition("tile").sortWithinPartitions("tile")
        near_dups = _collect_line_numbers(
            tiles.mapInArrow(partial(_verify_tiles, budget=budget), _LINE_KEY_SCHEMA),
            "near",
        )
        removals = materialize(
            exact_dups.join(near_dups, DOC_KEY_COLUMNS, "full"), "removed-lines"
        )
    return join_doc_results(
        docs, removals, id_column, text_column, partial(_remove_lines, text_column)
    )


@dataclass(frozen=True)
class _EditBudget:
    """Maximum edit distance between a line and a near-duplicate of equal or greater length."""

    max_edits: int
    full_chars: int

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.clip(lengths * self.max_edits // self.full_chars, 0, self.max_edits)


def _find_exact_duplicates(
    scratch: Scratch, texts: DataFrame, min_chars: int
) -> DataFrame:
    """Return the keys of lines whose 128-bit digest matches that of an earlier line."""
    lines = texts.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hash_cols = {f"digest_{seed}": F.xxhash64(F.lit(seed), "line") for seed in (1, 2)}
    is_eligible = ((F.length("line") >= min_chars) & has_word(F.col("line"))) | F.col(
        "line"
    ).rlike(r"[\p{L}\p{N}]")
    digests = scratch.store(
        lines.filter(is_eligible).withColumns(hash_cols).drop("line")
    )
    stats = digests.groupBy(*hash_cols).agg(
        F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )
    joined = lookup_join(digests, stats.filter(F.col("copies") > 1), list(hash_cols))
    return joined.filter(F.struct(*_LINE_KEY_COLUMNS) != F.col("first"))


def _collect_line_numbers(line_keys: DataFrame, output_column: str) -> DataFrame:
    return line_keys.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("line_no").alias(output_column)
    )


def _remove_lines(text_column: str, found: Column) -> dict[str, Column]:
    text = column(text_column).cast("string")
    exact, near = (
        F.coalesce(found[kind], F.array().cast("array<int>"))
        for kind in ("exact", "near")
    )

    def rebuild_text(lines: Column) -> Column:
        line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.concat(exact, near)
        )
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    return {
        text_column: F.when(found.isNull(), text).otherwise(
            evaluate_once(F.split(text, "\n"), rebuild_text)
        ),
        "n_lines": F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("bigint"),
        "n_exact_lines": F.size(exact).cast("bigint"),
        "n_near_lines": F.size(near).cast("bigint"),
    }


def probe_plan(max_edits: int) -> np.ndarray:
    """Return the substrings to probe with, as rows of (length difference, segment number, shift).

    At least one unchanged segment has, on each side, no more edits than there are segments on that side.
    This bounds its shift in both directions, leaving 26 probes for three edits.
    """
    return np.array(
        [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
    )


class _SegmentBlock(Block):
    """Segments and probes for a block's lines, excluding exact duplicates, which are listed in rows without text."""

    def __init__(
        self, documents: pa.Table, budget: _EditBudget, min_chars: int, tile_lines: int
    ) -> None:
        self._tile_lines = tile_lines
        self._places, self._lines = _first_occurrences(documents, min_chars)
        lengths = np.fromiter(map(len, self._lines), np.int64, len(self._lines))
        plans = [
            np.insert(probe_plan(edits), 0, edits, axis=1)
            for edits in range(budget.max_edits + 1)
        ]
        edits, length_diff, segment, shift = np.concatenate(plans).T
        # Probe each index with the plan for its line length. Zero-edit matches were already found by exact dedup.
        allowed_edits = budget.edits(lengths[:, None] - np.arange(budget.max_edits + 1))
        self._owners, probes = np.nonzero(
            (allowed_edits[:, length_diff] == edits) & (edits > 0)
        )
        indexed_length, segment = (
            lengths[self._owners] - length_diff[probes],
            segment[probes],
        )

        offsets = sizes_to_offsets(lengths)[self._owners] + shift[probes]
        starts, ends = (
            offsets + indexed_length * bound // (edits + 1)[probes]
            for bound in (segment, segment + 1)
        )
        hashes = _substring_hashes(code_points("".join(self._lines)), starts, ends)
        self.keys = mix64(
            hashes + mix64(indexed_length * (budget.max_edits + 1) + segment)
        )
        self.values = np.ones((len(probes), 2), np.uint32)
        self.values[:, 0] = ((length_diff == 0) & (shift == 0))[probes]

    def conclude(self, totals: np.ndarray) -> pa.Table:
        """Replicate each line to its posting lists' tiles: one grid row as a segment, one grid column as a probe."""
        hits = np.flatnonzero((totals[:, 0] > 0) & (totals[:, 1] > 1))
        n_rows, n_cols = (-(-totals[hits].astype(np.int64) // self._tile_lines)).T
        line_idx, keys = self._owners[hits], self.keys[hits]
        salts = (mix64(self._places[line_idx].sum(axis=1)) >> 1).view(np.int64)
        indexed, col_no = expand_groups(n_cols * self.values[hits, 0])
        probing, row_no = expand_groups(n_rows)
        cells = np.concatenate(
            [
                (salts % n_rows)[indexed] << 32 | col_no,
                row_no << 32 | (salts % n_cols)[probing],
            ]
        )
        hit_idx = np.concatenate([indexed, probing])
        roles = np.repeat([_INDEXED, _PROBING], [len(indexed), len(probing)])
        tiles = (keys[hit_idx] + mix64(cells)).view(np.int64)

        _, first_idx, inverse = np.unique(
            tiles + line_idx[hit_idx], return_index=True, return_inverse=True
        )
        merged_roles = np.zeros(len(first_idx), np.int8)
        np.bitwise_or.at(merged_roles, inverse, roles)
        line_idx = line_idx[hit_idx[first_idx]]
        lines = pa.array([self._lines[i] for i in line_idx.tolist()], pa.string())
        entries = {"line": lines, "tile": tiles[first_idx], "role": merged_roles}
        return pa.table(_line_key_arrays(self._places[line_idx]) | entries)


def _first_occurrences(
    documents: pa.Table, min_chars: int
) -> tuple[np.ndarray, list[str]]:
    """Return the (rank, variant, line_no) keys and the text of the lines eligible for the edit-distance join."""
    doc_keys = list(zip(*(documents[name].to_pylist() for name in DOC_KEY_COLUMNS)))
    exact_dups = {
        key: set(line_nos)
        for key, line_nos in zip(doc_keys, documents["exact"].to_pylist())
        if line_nos
    }
    lines = {
        (*key, line_no): line
        for key, text in zip(doc_keys, to_strings(documents["text"]))
        for line_no, line in enumerate(text.split("\n"))
        if line_no not in exact_dups.get(key, ())
        and (
            (len(line) >= min_chars and line.strip(_WHITE_SPACE))
            or any(map(str.isalnum, line))
        )
    }
    return np.array(list(lines), np.int64).reshape(-1, len(_LINE_KEY_COLUMNS)), list(
        lines.values()
    )


def _substring_hashes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes modulo 2**64 from prefix sums, in constant time per substring."""
    base = 0x9E3779B97F4A7C15
    prefix_sums = np.full(len(codes) + 1, base, np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= codes
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.full(len(codes) + 1, pow(base, -1, 2**64), np.uint64)
    return (prefix_sums[ends] - prefix_sums[starts]) * np.cumprod(
        inverse_powers, out=inverse_powers
    )[starts]


def _line_key_arrays(line_keys: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "rank": line_keys[:, 0],
        "variant": line_keys[:, 1],
        "line_no": line_keys[:, 2].astype(np.int32),
    }


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], budget: _EditBudget
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of lines that are near-duplicates of at least one earlier line in the same tile."""
    for entries in rebatch_by_key(batches, "tile"):
        line_keys = np.column_stack(
            [entries[name].to_numpy() for name in _LINE_KEY_COLUMNS]
        )
        line_keys, first_idx, line_idx = np.unique(
            line_keys, axis=0, return_index=True, return_inverse=True
        )
        lines = to_strings(entries["line"].take(first_idx))
        lengths = np.array([len(line) for line in lines])
        slices, edits = bounded_slices(lengths, SLICE_BYTES), budget.edits(lengths)
        sketches = np.concatenate(
            [bigram_sketches(lines[start:end]) for start, end in slices]
        )
        duplicates: set[int] = set()
        for probing, indexed in _tile_pairs(
            entries["tile"].to_numpy(), entries["role"].to_numpy()
        ):
            left, right = line_idx[probing], line_idx[indexed]
            may_match = (left != right) & may_be_within_distance(
                sketches[left], sketches[right], edits[right]
            )
            for pair in np.unique(
                (np.maximum(left, right) * len(lines) + np.minimum(left, right))[
                    may_match
                ]
            ).tolist():
                later, earlier = divmod(pair, len(lines))
                if later in duplicates:
                    continue
                if is_within_distance(
                    lines[later], lines[earlier], int(min(edits[later], edits[earlier]))
                ):
                    duplicates.add(later)
        yield pa.record_batch(_line_key_arrays(line_keys[sorted(duplicates)]))


def _tile_pairs(
    tiles: np.ndarray, roles: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (probing row, indexed row) pairs within each tile, in bounded batches. ``tiles`` must be sorted."""
    probing = np.flatnonzero(roles & _PROBING)
    indexed = np.flatnonzero(roles & _INDEXED)
    tile_starts, tile_ends = (
        np.searchsorted(tiles[indexed], tiles[probing], side)
        for side in ("left", "right")
    )
    for start, end in bounded_slices(tile_ends - tile_starts, _PAIR_BATCH_SIZE):
        probes, offsets = expand_groups((tile_ends - tile_starts)[start:end])
        yield probing[start + probes], indexed[tile_starts[start + probes] + offsets]
