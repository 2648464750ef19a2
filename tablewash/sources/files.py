"""Small-file I/O and directory checks using the Hadoop FileSystem API, so any URI works like a local path."""

import json
import re
from fnmatch import fnmatchcase
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

# File name patterns found in complete or partial Spark output.
_PART_FILE = "part-[0-9][0-9][0-9][0-9][0-9]*-*"
_SPARK_OUTPUT = (
    _PART_FILE,
    f".{_PART_FILE}.crc",
    "_SUCCESS",
    "._SUCCESS.crc",
    "_temporary",
    ".spark-staging-*",
)

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        # Bypass checksum files, which would make a saved file unreadable after a manual edit.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally, as writers do."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Expand a path or glob to absolute paths. Raise ``FileNotFoundError`` if nothing matches."""
    fs, hadoop_path = locate(spark, pattern)
    if not _GLOB_CHARACTER.search(pattern) and fs.exists(hadoop_path):
        return [hadoop_path.toString()]
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    ]
    if not matches:
        raise FileNotFoundError(f"No such file or folder: {pattern}")
    return matches


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a document as indented UTF-8 JSON, creating parent directories and overwriting any existing file."""
    content = json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False) + "\n"
    write_bytes(spark, content.encode(), path)


def write_bytes(spark: SparkSession, content: bytes, path: str) -> str:
    """Write or overwrite a small file, creating parent directories, and return its full URI."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return hadoop_path.toString()


def publish_json(spark: SparkSession, document: Any, path: str) -> None:
    """Atomically write a JSON document to a path that must not already exist."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, document, temp_path)
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has already published {path}")


def check_replaceable(spark: SparkSession, output_dir: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than complete or partial Spark output."""
    fs, hadoop_path = locate(spark, output_dir)
    if not fs.exists(hadoop_path):
        return
    if fs.isFile(hadoop_path):
        raise FileExistsError(
            f"Refusing to replace the file {output_dir}: the output is a folder of part files"
        )
    # Compare counts first to avoid fetching the names of what could be a million part files.
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join(_SPARK_OUTPUT) + "}"
    )
    if len(fs.listStatus(hadoop_path, output_filter)) == len(
        fs.listStatus(hadoop_path)
    ):
        return
    for name in list_names(spark, output_dir):
        if not any(fnmatchcase(name, pattern) for pattern in _SPARK_OUTPUT):
            raise FileExistsError(
                f"Refusing to replace {output_dir}: {name!r} is not part of an earlier output"
            )


def is_subpath(spark: SparkSession, path: str, base_path: str) -> bool:
    """Return whether ``path`` equals or is nested under ``base_path``, which may contain wildcards."""
    target, base = (
        PurePosixPath("/", locate(spark, p)[1].toString()) for p in (path, base_path)
    )
    return any(
        ancestor == base or ancestor.match(str(base))
        for ancestor in (target, *target.parents)
    )


def check_no_overlap(spark: SparkSession, input_pattern: str, output_path: str) -> None:
    """Raise ``ValueError`` if the output would overwrite the input or be read as input on the next run."""
    output_prefix = locate(spark, output_path)[1].toString().rstrip("/") + "/"
    contains_input = any(
        f"{match}/".startswith(output_prefix)
        for match in matching_paths(spark, input_pattern)
    )
    if contains_input or is_subpath(spark, output_path, input_pattern):
        raise ValueError(f"The output {output_path} overlaps the input {input_pattern}")
