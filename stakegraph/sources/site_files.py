"""Folders of site files: headerless ``src,dst,share,kind`` text, in one file per site.

A site that is too large for one file may instead deliver any number in a subfolder ``site=NAME``. Every file
is read, whatever its name, except for the markers and checksums that writers leave behind.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from stakegraph.functions.lines import parse_lines, get_valid_rows
from stakegraph.plans.sized import union_all
from stakegraph.sources.awkward_files import (
    COMPRESSION_MAGIC_BYTES,
    needs_fallback_reader,
    read_files_with_fallback,
)
from stakegraph.sources.files import STREAM_OPTIONS, FileEntry, FileSystem, literal_path
from stakegraph.sources.outputs import COMPLETION_MARKER, Output

SITE_PARTITION_PREFIX = "site="
METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|{COMPLETION_MARKER}|\..+\.crc|.+\._COPYING_"
)
# Site names that are safe to use as file names. A dot could be mistaken for a compression suffix.
SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
# The placeholder that Spark uses in folder names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_site_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single site file or a folder of site files in a splittable scan."""
    return _read_site_files(
        spark, FileSystem(spark, path), _list_site_files(spark, path)
    )


def read_site_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid lines of site files as typed rows."""
    return get_valid_rows(parse_lines(read_site_lines(spark, path)))


def compute_delivery_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a delivery's file paths, sizes and modification times, without reading the file contents."""
    file_system = FileSystem(spark, path)
    return _short_hash(
        repr(
            [
                (file.path, *file_system.size_and_time(file.path))
                for file in _list_site_files(spark, path)
            ]
        )
    )


def write_site_files(lines: DataFrame, path: str, label: str = "") -> str:
    """Publish rows of ``site`` and ``line`` as a folder of site files, and return that folder.

    If the latest version has the same non-empty ``label``, skip the write and return its folder instead.
    """
    output = Output(lines.sparkSession, path)
    file_system = output.files

    def write_version(folder: str) -> None:
        staging = f"{folder}/_staging"
        lines.select("site", "line").hint("rebalance", "site").write.partitionBy(
            "site"
        ).text(staging)
        for partition in _filter_visible(file_system.entries(staging)):
            site = partition.name.removeprefix(SITE_PARTITION_PREFIX)
            part_files = _filter_visible(file_system.entries(partition.path))
            if len(part_files) == 1 and SAFE_NAME_PATTERN.fullmatch(site):
                file_system.move(part_files[0].path, f"{folder}/{site}")
            else:
                file_system.move(partition.path, f"{folder}/{partition.name}")

    return (
        output.latest()
        if label and output.is_at(label)
        else output.publish(write_version, label=label)
    ).path


class SiteInbox:
    """A landing folder for site files. A site's later files go into subfolders, such as one per day.

    Spark's file stream decides how to read a file from its name alone. Files whose names it could misinterpret are
    excluded from the stream and read instead from the plain-text copies that ``take_in`` writes to ``copies``.
    """

    MISLEADING_NAME = (
        rf"(?i)^[_.]|:|({'|'.join(map(re.escape, COMPRESSION_MAGIC_BYTES))})$"
    )

    def __init__(self, spark: SparkSession, folder: str, copies: str) -> None:
        self._spark = spark
        self._folder = folder
        self._copies = copies

    def lines(self) -> DataFrame:
        """Return a stream of all site lines, after copying any existing files that match ``MISLEADING_NAME``."""
        FileSystem(self._spark, self._copies).make_folder(self._copies)
        self.take_in()
        inbox_stream, copies_stream = (
            self._spark.readStream.options(
                recursiveFileLookup="true", **STREAM_OPTIONS
            ).text(folder)
            for folder in (self._folder, self._copies)
        )
        filtered_stream = inbox_stream.where(
            f"NOT _metadata.file_name RLIKE r'{self.MISLEADING_NAME}'"
        )
        return _add_site_column(filtered_stream).union(_add_site_column(copies_stream))

    def take_in(self) -> None:
        """Copy each file that matches ``MISLEADING_NAME`` once. The stream sees a copy only when it is complete."""
        inbox_fs = FileSystem(self._spark, self._folder)
        copies_fs = FileSystem(self._spark, self._copies)
        for file in _list_files_recursively(inbox_fs, self._folder):
            copy_path = f"{self._copies}/{_short_hash(file.path)}"
            if re.search(self.MISLEADING_NAME, file.name) and not copies_fs.exists(
                copy_path
            ):
                staging = f"{self._copies}/_{uuid.uuid4().hex}"
                site = quote(_parse_site_name(file), safe="") or HIVE_DEFAULT_PARTITION
                _read_site_files(self._spark, inbox_fs, [file]).select(
                    "line"
                ).write.text(f"{staging}/{SITE_PARTITION_PREFIX}{site}")
                copies_fs.move(staging, copy_path)


def _read_site_files(
    spark: SparkSession, file_system: FileSystem, site_files: list[FileEntry]
) -> DataFrame:
    fallback_sites = {
        file.path: _parse_site_name(file)
        for file in site_files
        if needs_fallback_reader(file_system, file)
    }
    native_paths = [
        literal_path(file.path)
        for file in site_files
        if file.path not in fallback_sites
    ]
    scans = [read_files_with_fallback(spark, fallback_sites)] if fallback_sites else []
    if native_paths:
        scans.append(
            _add_site_column(
                spark.read.option("recursiveFileLookup", "true").text(native_paths)
            )
        )
    return union_all(scans or [spark.range(0).selectExpr("'' AS site", "'' AS line")])


def _parse_site_name(file: FileEntry) -> str:
    folder = posixpath.basename(posixpath.dirname(file.path))
    if not folder.startswith(SITE_PARTITION_PREFIX):
        return file.name
    return (
        ""
        if folder == SITE_PARTITION_PREFIX + HIVE_DEFAULT_PARTITION
        else unquote(folder.removeprefix(SITE_PARTITION_PREFIX))
    )


def _add_site_column(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to ``site`` and ``line``, deriving the site from the file path."""

    def percent_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    folder_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    partition_value_sql = percent_decode(
        percent_decode(f"substring({folder_sql}, {len(SITE_PARTITION_PREFIX) + 1})")
    )
    site_sql = f"""
        CASE WHEN {folder_sql} = '{SITE_PARTITION_PREFIX}{HIVE_DEFAULT_PARTITION}' THEN ''
             WHEN startswith({folder_sql}, '{SITE_PARTITION_PREFIX}') THEN {partition_value_sql}
             WHEN contains(_metadata.file_name, '%') THEN {percent_decode('_metadata.file_name')}
             ELSE _metadata.file_name END"""
    return text_df.selectExpr(f"{site_sql} AS site", "value AS line")


def _list_site_files(spark: SparkSession, path: str) -> list[FileEntry]:
    file_system = FileSystem(spark, path)
    if not file_system.exists(path):
        raise FileNotFoundError(f"no site file or folder at {path}")
    latest_version = Output(spark, path).latest()
    return list(
        _list_files_recursively(
            file_system,
            latest_version.path if latest_version else path,
            SITE_PARTITION_PREFIX,
        )
    )


def _list_files_recursively(
    file_system: FileSystem, folder: str, subfolder_prefix: str = ""
) -> Iterator[FileEntry]:
    """Yield the data files in a folder and under its non-hidden subfolders that start with ``subfolder_prefix``."""
    for entry in file_system.entries(folder):
        if not entry.is_folder and not METADATA_FILE_PATTERN.fullmatch(entry.name):
            yield entry
        elif (
            entry.is_folder
            and entry.name.startswith(subfolder_prefix)
            and _filter_visible([entry])
        ):
            yield from _list_files_recursively(file_system, entry.path)


def _filter_visible(entries: list[FileEntry]) -> list[FileEntry]:
    return [entry for entry in entries if not entry.name.startswith(("_", "."))]


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
