"""Pack tokenized documents into fixed-length training sequences, splitting only those that exceed that length."""

import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.llm.arrays import sizes_to_offsets, to_lists, to_structs
from tablewash.llm.bin_completion import assign_bins, pack_bins
from tablewash.llm.tasks import map_texts, ship_package
from tablewash.llm.token_ids import ID_TYPE, shared_encoder
from tablewash.sources.files import read_text
from tablewash.sources.scratch import materialize, materialize_counted

_PIECE_SORT_COLUMNS = ["id", "piece", "length", "ids_crc32"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4_096,
    by_word: bool = False,
    with_ids: bool = False,
    shard_pieces: int = 8_192,
    max_steps: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and bin-pack them into as few sequences of ``capacity`` tokens as the search can find.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than ``capacity`` are
    split into full-length pieces and a remainder. Pieces are hash-partitioned into shards with similar length
    distributions, and each shard is packed by :mod:`tablewash.llm.bin_completion`. A second pass then
    pools the pieces from each shard's least-filled sequence and repacks them.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, which is broadcast to the executors.
        by_word: Whether words may be encoded independently; see :class:`tablewash.llm.token_ids.TextEncoder`.
        with_ids: Also return each piece's ``ids``, for :func:`assemble_sequences`. Otherwise tokens are not shuffled.
        shard_pieces: Target number of pieces per shard.
        max_steps: Maximum bin completions to try per shard. Any remaining pieces are packed with best fit.

    Returns:
        One row per piece: the document id, ``piece`` (0-based), ``start`` within the document, ``length``,
        ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id``, and ``offset`` within that
        sequence, with no gaps between pieces. Null and empty texts encode to just ``end_id``. Every row is packed,
        including duplicates and rows with a null id. Length ties are broken by id, so the output is deterministic.
        Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    tokenize = partial(
        _tokenize_and_split,
        definition=definition,
        by_word=by_word,
        end_id=end_id,
        capacity=capacity,
        with_ids=with_ids,
    )
    piece_schema = "length bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    pieces = map_texts(
        tokenize, f"array<struct<{piece_schema}>>", column(text_column).cast("string")
    )
    pieces = (
        docs.select(column(id_column).alias("id"), pieces.alias("pieces"))
        .select("id", F.posexplode("pieces").alias("piece", "content"))
        .select(
            "id",
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            "content.*",
        )
    )
    return pack_pieces(pieces, capacity, shard_pieces, max_steps).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int, max_steps: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with ``id``, ``piece``, ``length`` and ``ids_crc32``."""
    spark = pieces.sparkSession
    schema = (
        f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint, is_rest boolean"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _PIECE_SORT_COLUMNS])
        lengths = shard["length"].to_pylist()
        bin_ids, offsets = assign_bins(lengths, pack_bins(lengths, capacity, max_steps))
        bin_loads = np.bincount(bin_ids, lengths)
        return (
            shard.drop_columns("shard")
            .append_column("sequence_id", [shard["shard"].to_numpy() << 32 | bin_ids])
            .append_column("offset", [offsets])
            .append_column(
                "is_rest",
                [(bin_ids == bin_loads.argmin()) & (bin_loads.min() < capacity)],
            )
        )

    def shard_and_pack(df: DataFrame, first_shard: int) -> tuple[DataFrame, int]:
        df, n_pieces = materialize_counted(df, "pieces")
        n_shards = max(math.ceil(n_pieces / shard_pieces), 1)
        df = df.withColumn(
            "shard",
            first_shard + F.pmod(F.xxhash64(*_PIECE_SORT_COLUMNS), F.lit(n_shards)),
        )
        # Packing is CPU-heavy on little data, so set the partition count to stop AQE coalescing shards into one task.
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return (
            df.repartition(n_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, schema),
            n_shards,
        )

    ship_package(spark)
    packed_df, n_shards = shard_and_pack(pieces, first_shard=0)
    if n_shards > 1:
        packed_df = materialize(packed_df, "packed")
        repacked_df, _ = shard_and_pack(
            packed_df.filter("is_rest").select(*pieces.columns), first_shard=n_shards
        )
        packed_df = packed_df.filter("NOT is_rest").union(repacked_df)
    return packed_df.drop("is_rest")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into one row per ``sequence_id``, with ``ids`` and piece ``offsets``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(ordered["ids"]).alias("ids"), ordered["offset"].alias("offsets")
    )


def _tokenize_and_split(
    texts: pa.Array,
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> pa.Array:
    eos = np.array([end_id], ID_TYPE)
    documents = [
        np.concatenate([ids, eos])
        for ids in shared_encoder(definition.value, by_word).encode(texts)
    ]
    pieces = [
        ids[start : start + capacity]
        for ids in documents
        for start in range(0, len(ids), capacity)
    ]
    lengths = np.array([len(piece) for piece in pieces])
    fields = {
        "length": lengths,
        "ids_crc32": np.array([zlib.crc32(piece) for piece in pieces]),
    }
    if with_ids:
        fields["ids"] = to_lists(
            np.concatenate(pieces).astype(np.int32), sizes_to_offsets(lengths)
        )
    return to_lists(
        to_structs(**fields),
        sizes_to_offsets(
            np.array([math.ceil(len(ids) / capacity) for ids in documents])
        ),
    )
