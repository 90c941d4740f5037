"""Versioned outputs with atomic commits, so that readers never see a partial write.

An output is a folder of versions. Each version is written to a new subfolder and is committed by creating its
marker file, so an interrupted job leaves the output unchanged and is safe to rerun. A ``whole`` version is a
full snapshot that supersedes all earlier versions. Any other version is incremental, and may compact the versions
from ``since`` onward. Nothing is overwritten or deleted, and an output supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stakegraph.sources.files import FileSystem

COMPLETION_MARKER = "_COMPLETE"
VERSION_COLUMN = "output_version"
VERSION_NAME_PATTERN = re.compile(
    VERSION_COLUMN
    + r"=(?P<number>\d{10})-(?P<extent>whole|part(?P<since>\d*))-(?P<label>.*)-[0-9a-f]+"
)


@dataclass(frozen=True)
class Version:
    path: str
    number: int
    whole: bool
    label: str
    since: int


class Output:
    """A folder of output versions, independent of file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current output, oldest first."""
        active: list[Version] = []
        for version in self._newest_first():
            if not active or version.number < active[0].since:
                active.insert(0, version)
            if version.whole:
                break
        return active

    def superseded(self) -> list[str]:
        """List the folders that no new reader needs: superseded versions and uncommitted, interrupted writes."""
        active = self.versions()
        matches = (
            VERSION_NAME_PATTERN.fullmatch(name) for name in self.files.names(self.path)
        )
        candidates = (
            f"{self.path}/{match[0]}"
            for match in matches
            if match and active and int(match[1]) <= active[-1].number
        )
        return sorted(set(candidates) - {version.path for version in active})

    def latest(self) -> Version | None:
        return next(self._newest_first(), None)

    def is_at(self, label: str) -> bool:
        """Return whether the latest version was built from the input identified by ``label``."""
        latest = self.latest()
        return latest is not None and latest.label == label

    def publish(
        self,
        write_fn: Callable[[str], None],
        *,
        whole: bool = True,
        label: str = "",
        since: int | None = None,
    ) -> Version:
        """Call ``write_fn`` with a new folder path, then commit that folder as the latest version."""
        latest = self.latest()
        number = latest.number + 1 if latest else 0
        extent = "whole" if whole else f"part{'' if since is None else since}"
        path = f"{self.path}/{VERSION_COLUMN}={number:010d}-{extent}-{label}-{uuid.uuid4().hex[:12]}"
        write_fn(path)
        self.files.write_text(f"{path}/{COMPLETION_MARKER}", "")
        return Version(path, number, whole, label, number if since is None else since)

    def _newest_first(self) -> Iterator[Version]:
        for name in reversed(self.files.names(self.path)):
            match = VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and self.files.exists(f"{path}/{COMPLETION_MARKER}"):
                number = int(match["number"])
                since = int(match["since"] or match["number"])
                yield Version(
                    path, number, match["extent"] == "whole", match["label"], since
                )
