"""Split very large multiline CSV files into chunks that Spark can read in parallel.

Spark reads a multiline CSV file in a single task, because any newline may be inside a quoted field.
The same file is splittable when read as plain text. One pass computes each input split's final
quote state for both possible initial states: outside and inside quotes. Propagating the state from
the start of the file identifies the records that cross split boundaries. These are written to their
own chunks, and all other lines are copied unchanged, without a shuffle. Fields are still parsed by
Spark's CSV reader.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewash.sources.files import matching_paths, size_in_bytes
from tablewash.sources.scratch import Scratch, materialize

ONE_TASK_BYTES = 256 * 2**20

_COMPRESSED = r"\.(gz|zst|lz4|snappy|deflate)$"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_WHOLE_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_WHOLE_FIELD},)*+"{_INSIDE_QUOTES}\z'

# A marker packs a line ID with one flag bit per initial quote state, set if the line ends inside quotes.
_OPENS, _STAYS_OPEN, _FLAG_BITS = 2, 1, 2

_PLAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["split", "split_no", "head_piece", "body_from", "tail_from", "header_line"],
        pa.int64(),
    )
    | {"crlf": pa.bool_()}
)


def find_oversized_files(spark: SparkSession, path: str) -> list[str]:
    """Return the large, splittable files that are well above the average input size per core.

    There are always fewer such files than cores. File contents are not read.
    """
    total_bytes = sum(
        size_in_bytes(spark, match) for match in matching_paths(spark, path)
    )
    threshold_bytes = max(
        ONE_TASK_BYTES, 1.5 * total_bytes / spark.sparkContext.defaultParallelism
    )
    # Chunking would lose partition columns derived from directory names, such as year=2024.
    if total_bytes <= threshold_bytes or spark.read.text(path).columns != ["value"]:
        return []
    files_df = spark.read.format("binaryFile").load(path)
    oversized_df = files_df.where(
        (F.col("length") > threshold_bytes) & ~F.col("path").rlike(_COMPRESSED)
    )
    return [
        file_path
        for (file_path,) in oversized_df.select("_metadata.file_path").collect()
    ]


def split_into_chunks(
    spark: SparkSession, path: str, files: Sequence[str], names: Sequence[str]
) -> str:
    """Copy ``files`` from ``path`` to scratch space as record-aligned chunks with headers, and return their glob."""
    lines_df = spark.read.text(path, lineSep="\n").where(
        F.col("_metadata.file_path").isin(list(files))
    )
    lines_df = lines_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.xxhash64("_metadata", F.spark_partition_id()).alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    planned_df = lines_df.join(
        materialize(_plan_chunks(_summarize_splits(lines_df)), "splits"),
        "split",
        "left",
    )

    line_id = F.col("line")
    body_chunk_id = 2 * F.col("split_no")
    chunk_id = (
        F.when(
            F.isnull("split_no"),
            F.raise_error("The input or its splits changed while it was being cut"),
        )
        .when(line_id >= F.col("tail_from"), body_chunk_id + 1)
        .when(line_id >= F.col("body_from"), body_chunk_id)
        .otherwise(F.col("head_piece"))
    )
    header = ",".join('"' + name.replace('"', '""') + '"' for name in names)
    needs_header = line_id.isin(F.col("body_from"), F.col("tail_from")) & (
        line_id != F.col("header_line")
    )
    header_prefix = F.when(
        needs_header, F.when(F.col("crlf"), header + "\r").otherwise(header)
    )
    chunked_df = planned_df.withColumns(
        {"piece": chunk_id, "value": F.concat_ws("\n", header_prefix, "value")}
    )

    output_dir = Scratch(spark, "pieces").path("csv")
    in_body = F.col("piece") == body_chunk_id
    chunked_df = chunked_df.withColumns(
        {"in_body": in_body, "piece": F.concat_ws("-", F.md5("file_path"), "piece")}
    )
    partitioned_df = chunked_df.where("in_body").union(
        chunked_df.where("NOT in_body").repartition("piece")
    )
    sorted_df = partitioned_df.sortWithinPartitions("piece", "split_no", "line").select(
        "piece", "value"
    )
    sorted_df.write.partitionBy("piece").option("maxRecordsPerFile", 0).text(output_dir)
    return f"{output_dir}/piece=*"


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's first line ID and its final quote states, ``from_outside`` and ``from_inside``."""
    text, line_id = F.col("value"), F.col("line")
    marker = F.when(
        text.contains('"'), F.shiftleft(line_id, _FLAG_BITS) + _quote_flags(text)
    )
    # The collected list is bounded: at most one marker per line in the split.
    markers_df = lines_df.groupBy("split", "file_path", "file_block_start").agg(
        F.min(line_id).alias("first_line"),
        F.min_by(text.endswith("\r"), line_id).alias("crlf"),
        F.sort_array(F.collect_list(marker)).alias("marks"),
    )
    end_states = {
        "from_outside": _track_quote_state(inside=False),
        "from_inside": _track_quote_state(inside=True),
    }
    return markers_df.withColumns(end_states).drop("marks")


def _quote_flags(text: Column) -> Column:
    opens, stays_open = (
        line.rlike(_ENDS_INSIDE_QUOTES).cast("int")
        for line in (text, F.concat(F.lit('"'), text))
    )
    # A final quote that follows an ordinary character cannot leave a field open, so most lines skip the regex.
    padded = F.concat(F.lit(","), text)
    after_last_quote = F.substring_index(text, '"', -1)
    after_comma, after_quote = (
        padded.endswith(F.concat(F.lit(pair), after_last_quote))
        for pair in (',"', '""')
    )
    return F.when(
        after_comma | after_quote, opens * _OPENS + stays_open * _STAYS_OPEN
    ).otherwise(0)


def _track_quote_state(inside: bool) -> Column:
    """Compute a split's final quote state, given whether it starts ``inside`` quotes.

    The result also holds the first line that ends a multiline record and the last line that starts one.
    """

    def build_state(
        is_inside: Column, first_close: Column, last_open: Column
    ) -> Column:
        return F.struct(
            is_inside.alias("inside"),
            first_close.alias("first_close"),
            last_open.alias("last_open"),
        )

    def update_state(acc: Column, marker: Column) -> Column:
        line_id = F.shiftright(marker, _FLAG_BITS)
        ends_inside = (
            marker.bitwiseAND(F.when(acc.inside, _STAYS_OPEN).otherwise(_OPENS)) != 0
        )
        close_line = F.when(acc.inside & ~ends_inside, line_id)
        open_line = F.when(ends_inside & ~acc.inside, line_id)
        return build_state(
            ends_inside,
            F.coalesce(acc.first_close, close_line),
            F.coalesce(open_line, acc.last_open),
        )

    null_line_id = F.lit(None).cast("bigint")
    return F.aggregate(
        "marks", build_state(F.lit(inside), null_line_id, null_line_id), update_state
    )


def _plan_chunks(summary_df: DataFrame) -> DataFrame:
    """Divide each split into a head (rest of an earlier record), body (complete records) and tail (partial record)."""

    def plan_file_chunks(splits: pa.Table) -> pa.Table:
        splits = splits.sort_by("file_block_start").to_pylist()
        head_chunk_id = None
        plans = []
        header_line = splits[0]["first_line"]
        crlf = splits[0]["crlf"]
        for split_no, split in enumerate(splits):
            if head_chunk_id is None:
                end_state = split["from_outside"]
                body_start = split["first_line"]
            else:
                end_state = split["from_inside"]
                body_start = (
                    None
                    if end_state["first_close"] is None
                    else end_state["first_close"] + 1
                )
            tail_start = end_state["last_open"] if end_state["inside"] else None
            plans.append(
                (
                    split["split"],
                    split_no,
                    head_chunk_id,
                    body_start,
                    tail_start,
                    header_line,
                    crlf,
                )
            )
            if not end_state["inside"]:
                head_chunk_id = None
            elif tail_start is not None:
                head_chunk_id = 2 * split_no + 1
        return pa.table(list(zip(*plans)), schema=_PLAN_SCHEMA)

    return summary_df.groupBy("file_path").applyInArrow(
        plan_file_chunks, from_arrow_schema(_PLAN_SCHEMA)
    )
