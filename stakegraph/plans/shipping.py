"""Makes this package importable in the executors' Python workers, without installing it there."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from stakegraph.plans.workspace import new_folder_path
from stakegraph.sources.files import FileSystem

PACKAGE_NAME = "stakegraph"
ARCHIVE_NAME = f"{PACKAGE_NAME}-modules.zip"

# Spark fails all subsequent tasks if two threads each add their own archive under the same name.
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors via the checkpoint folder, once per application."""
    with _ship_lock:
        if not any(
            path.endswith(f"/{ARCHIVE_NAME}") for path in spark.sparkContext.listFiles
        ):
            _add_archive(spark)


def _add_archive(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(PACKAGE_NAME), PACKAGE_NAME):
            archive.writestr(name, module.read_bytes())
    path = f"{new_folder_path(spark, 'modules')}/{ARCHIVE_NAME}"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
