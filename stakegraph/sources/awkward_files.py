"""Fallback reader for text files that Spark's built-in reader skips or fails on because of their names.

Spark treats a leading ``_`` or ``.`` as a hidden file, parses a colon as a URI scheme, and infers compression
from a suffix such as ``.gz``. All of these are valid in a site name, so the executors read such files through
Arrow's file systems instead. If Arrow cannot access a file, the job fails rather than skipping it.
"""

from __future__ import annotations

import codecs
import io
import posixpath
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stakegraph.plans.shipping import ship_package
from stakegraph.sources.files import FileEntry, FileSystem

# The file extensions that Spark decompresses, mapped to the magic bytes of each format.
COMPRESSION_MAGIC_BYTES = {
    ".gz": b"\x1f\x8b",
    ".gzip": b"\x1f\x8b",
    ".bz2": b"BZh",
    ".deflate": b"\x78",
    ".lz4": b"\x00",
    ".snappy": b"\x00",
    ".zst": b"\x28\xb5\x2f\xfd",
    ".zstd": b"\x28\xb5\x2f\xfd",
}
SPLIT_BYTES = 16 << 20


def needs_fallback_reader(file_system: FileSystem, file: FileEntry) -> bool:
    magic_bytes = COMPRESSION_MAGIC_BYTES.get(posixpath.splitext(file.name)[1].lower())
    is_compressed = (
        magic_bytes is not None
        and file_system.read_start(file.path, len(magic_bytes)) == magic_bytes
    )
    has_unsupported_name = file.name.startswith(("_", ".")) or ":" in file.name
    if has_unsupported_name and is_compressed:
        raise ValueError(
            f"cannot decompress {file.path} under this name; move it into a folder site=NAME"
        )
    return has_unsupported_name or (magic_bytes is not None and not is_compressed)


def read_files_with_fallback(
    spark: SparkSession, sites: Mapping[str, str]
) -> DataFrame:
    """Read files in byte-range splits as ``site`` and ``line`` rows. ``sites`` maps each path to its site."""
    ship_package(spark)
    splits = [
        (path, site, start)
        for path, site in sites.items()
        for start in range(
            0, FileSystem(spark, path).size_and_time(path)[0], SPLIT_BYTES
        )
    ]
    split_bytes = SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, site, start in (
            splits[split_id]
            for batch in batches
            for split_id in batch["id"].to_pylist()
        ):
            lines = pa.array(
                _read_split_lines(path, start, start + split_bytes), pa.binary()
            )
            yield pa.record_batch({"site": pa.repeat(site, len(lines)), "line": lines})

    split_ids = spark.range(len(splits), numPartitions=max(len(splits), 1))
    return split_ids.mapInArrow(read_splits, "site string, line binary").selectExpr(
        "site", "string(line) AS line"
    )


def _read_split_lines(path: str, start: int, end: int) -> list[bytes]:
    with io.BufferedReader(_open_hadoop_path(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        content = file.read(max(end - file.tell(), 0))
        if content and not content.endswith(b"\n"):
            content += file.readline()
    return (content if start else content.removeprefix(codecs.BOM_UTF8)).splitlines()


def _open_hadoop_path(path: str) -> pa.NativeFile:
    """Open a Hadoop path string, which is a URI without percent-encoding."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file(rest)
    file_system, location = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return file_system.open_input_file(location)
