"""Manages the shared folder in which jobs store checkpoints and intermediate tables."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from stakegraph.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[StepFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's own folder under ``spark.checkpoint.dir``.

    A cluster has to name a folder that every executor can reach, so that saved steps outlive the
    executor that wrote them. Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        not configured_dir
        or posixpath.normpath(urlparse(configured_dir).path or "/") in current_dir
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the checkpoint folder."""
    return output or new_folder_path(spark, "output")


class StepFolder:
    """The folder of one intermediate table. It generates its own unique path, so it can never delete other data."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = new_folder_path(spark, "step")
        if (scratch_folders := _scratch_folders.get()) is not None:
            scratch_folders.append(self)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        FileSystem(self._spark, self._path).remove(self._path)


@contextmanager
def scratch() -> Iterator[Callable[..., None]]:
    """Delete, on exit, the intermediate tables that were saved within the block.

    Yields a function that exempts the given folders from cleanup and transfers them to the enclosing block, if any.
    """
    folders: list[StepFolder] = []
    parent_folders = _scratch_folders.get()

    def keep(*folders_to_keep: StepFolder | None) -> None:
        for folder in set(folders).intersection(folders_to_keep):
            folders.remove(folder)
            if parent_folders is not None:
                parent_folders.append(folder)

    token = _scratch_folders.set(folders)
    try:
        yield keep
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="stakegraph-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
