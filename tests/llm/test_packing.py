import math
import random
import struct
import zlib
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewash.llm import queries
from tablewash.llm.bin_completion import best_fit_decreasing, pack_bins
from tablewash.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return str(tokenizer_dir / queries.WORD_TOKENIZER_FILE)


def compute_min_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the bin count and the last bin's load for the optimal packing order of the remaining items."""
        subproblems = (
            (solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        )
        candidates = (
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for (n, load), size in subproblems
        )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def assert_valid_bins(bins, sizes, capacity):
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(sum(contents) <= capacity for contents in bins)


def assert_valid_packing(pieces, rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    assert sorted((piece[:5] for piece in pieces), key=repr) == sorted(
        expected, key=repr
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=11)
    | st.lists(st.integers(6, 15), min_size=6, max_size=12)
)
def test_small_instances_are_solved_optimally(sizes):
    bins = pack_bins(sizes, 30, max_steps=100_000)
    assert_valid_bins(bins, sizes, 30)
    assert len(bins) == compute_min_bin_count(sizes, 30)


@pytest.mark.parametrize("seed", range(10))
def test_search_finds_perfect_packings_that_best_fit_misses(seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(380, 490), rng.randrange(251, 260)) for _ in range(8)]
    sizes = [size for pair in pairs for size in (*pair, 1_000 - sum(pair))]
    assert (
        len(pack_bins(sizes, 1_000, max_steps=100_000))
        == 8
        < len(best_fit_decreasing(sizes, 1_000))
    )


@pytest.mark.parametrize("max_steps", [0, 1, 30])
def test_step_limited_search_is_no_worse_than_best_fit(max_steps):
    sizes = random.Random(0).choices(range(200, 500), k=300)
    bins = pack_bins(sizes, 1_000, max_steps)
    assert_valid_bins(bins, sizes, 1_000)
    assert len(bins) <= len(best_fit_decreasing(sizes, 1_000))


@pytest.mark.parametrize("by_word", [True, False])
def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer_path, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ e ́ İ it 's <|endoftext|>x",
        generate_text(random.Random(0), 20_000),
        *["same size"] * 9,
    ]
    rows = [*assign_random_ids(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    options = {
        "end_id": 1,
        "capacity": 16,
        "by_word": by_word,
        "with_ids": True,
        "shard_pieces": 1_000,
    }
    packed_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_path,
        **options,
    )
    pieces = packed_df.collect()
    assert_valid_packing(pieces, rows, tokenizer_path, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][piece.offset :][: piece.length] == piece.ids
        for piece in pieces
    )


def test_remainders_from_all_shards_are_packed_together(spark):
    pieces_df = spark.range(3_000).selectExpr(
        "id", "0 AS piece", "1 + pmod(hash(id), 40) AS length", "0L AS ids_crc32"
    )
    packed_df = pack_pieces(pieces_df, capacity=500, shard_pieces=300, max_steps=1_000)
    sequence_lengths = [
        length for _, length in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert packed_df.select("id").distinct().count() == packed_df.count() == 3_000
    assert max(sequence_lengths) <= 500
    # Without cross-shard repacking, each of the ten shards would waste about half a sequence.
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 500) + 1


def test_empty_table(spark, tokenizer_path):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_path, end_id=1
        ).collect()
        == []
    )


def test_query_on_sample_data_reaches_lower_bound(spark, sample_dir, tokenizer_path):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_dir).collect(),
            rows,
            tokenizer_path,
            4_096,
        )
        == 0
    )
