import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm import queries
from tablewash.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Vocabulary
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = (tokenizer_dir / queries.BYTE_RANKS_FILE).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return create_tiktoken_encoder(ranks)


def create_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("aet's \n\x1c\x85.1"),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_handles_merge_ties_and_unordered_ranks_across_text_lengths(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randrange(2, 6))) for _ in range(30)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("aab", k=length)) for length in range(300)]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(create_tiktoken_encoder(ranks), texts)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, ranks, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        "a" * 20_000,
        generate_text(random.Random(0), 800_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    tokenizer = ByteBpe(spark, ranks)
    round_trip_df = docs_df.select(tokenizer.encode(F.col("text")).alias("ids")).select(
        "ids", tokenizer.decode(F.col("ids"))
    )
    assert_rows(
        round_trip_df,
        [(expected_ids(text or ""), (text or "").encode()) for text in texts],
    )
    assert (
        create_documents_df(spark, [])
        .select(tokenizer.round_trip(F.col("text")))
        .collect()
        == []
    )


def test_rejects_invalid_vocabulary_and_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(IndexError):
        Vocabulary(SINGLE_BYTE_RANKS).decode(pa.array([[256]]))


def test_query_matches_tiktoken_without_shuffle(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.token_round_trip(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(
        result,
        [
            build_expected_row(*row)
            for row in read_rows(sample_dir, "documents", "doc_id", "text")
        ],
    )
