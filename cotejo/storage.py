"""File system helpers and scratch storage for intermediate tables."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cotejo.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch folders created by this process. Cleanup never deletes any other folder.
_application_scope: list[Folder] = []
_scope: ContextVar[list[Folder]] = ContextVar("scratch_scope")


class Folder:
    """Wraps a path on Spark's Hadoop file system. Handles metadata and small text files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _entry(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def _listing(self) -> dict[str, JavaObject]:
        statuses = (
            self._fs.listStatus(self._path) if self._fs.exists(self._path) else []
        )
        status_by_name = {status.getPath().getName(): status for status in statuses}
        return {
            name: status
            for name, status in status_by_name.items()
            if not name.startswith(("_", "."))
        }

    def names(self) -> list[str]:
        """List the entries that Spark doesn't treat as hidden. The list is empty if the folder doesn't exist."""
        return sorted(self._listing())

    def sizes(self) -> dict[str, int]:
        return {name: status.getLen() for name, status in self._listing().items()}

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cotejo-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root().name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory.

    It is removed at the end of the innermost :func:`scratch_scope`, or at application exit if there is none.
    """
    folder = Folder(spark, f"{_scratch_root(spark)}/cotejo-{label}-{uuid.uuid4().hex}")
    _scope.get(_application_scope).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames backed by them become invalid."""
    folders: list[Folder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_folders(folders)


def _delete_folders(folders: list[Folder]) -> None:
    for folder in folders:
        folder._fs.delete(folder._path, True)


@atexit.register
def _remove_at_exit() -> None:
    with suppress(Py4JError, OSError):
        _delete_folders(_application_scope)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails rather than overwrite existing data.

    ``dense`` enables zstd compression, which is worthwhile for large tables of IDs and JSON.
    """
    df.write.parquet(
        path, partitionBy=partition_by, compression="zstd" if dense else None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return ``folder``, which must be empty, or a new :func:`scratch_folder` if none is given."""
    if folder and Folder(spark, folder).names():
        raise InputError(f"{folder} is not empty")
    return folder or scratch_folder(spark, label)


def materialize(df: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so multiple consumers don't recompute it.

    A table in shared storage survives executor loss, truncates the lineage, lets each consumer prune
    columns and gives the optimizer accurate size statistics.
    """
    return write_table(df, scratch_folder(df.sparkSession, label), dense=dense)
