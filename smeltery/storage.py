"""Shared storage: paths on any Hadoop file system, and scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import SmelteryError

_RENAME_LOCK = threading.Lock()
# Tracks the working folders of the current thread's innermost `tidying` block.
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("made", default=None)


class StoragePath:
    """A Hadoop file system path, with the operations needed for small metadata files."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._path.getParent())

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def has_entries(self) -> bool:
        return self.exists() and len(self._fs.listStatus(self._path)) > 0

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def named_for(self, key: str) -> StoragePath:
        """Return the child path for `key`, URL-encoding any special characters."""
        return self / f"of-{quote(key, safe='')}"

    def unique_child(self, label: str) -> StoragePath:
        """Return a unique child path prefixed with `label`."""
        return self / f"{label}-{uuid.uuid4().hex}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create this file atomically with the given text. Return False if it already exists."""
        if self.exists():
            return False
        temp_path = self.parent.unique_child("_draft")
        temp_path.write_text(text)
        return temp_path.rename_to(self)

    def rename_to(self, target: StoragePath) -> bool:
        """Rename this path without overwriting. Return False if `target` already exists.

        This is atomic on HDFS. On local disks and object stores it is not, so the guarantee only
        holds between threads of the same process.
        """
        with _RENAME_LOCK:
            return not target.exists() and self._fs.rename(self._path, target._path)

    def move_to(self, target: StoragePath) -> None:
        """Move this path to `target`, creating parent folders. Raises an error on failure."""
        target.parent.make_folder()
        if not self.rename_to(target):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self) -> None:
        """Archive this path, if it exists, in a sibling folder that Spark's readers ignore."""
        if self.exists():
            # Use two hidden levels, because a glob such as `*` matches the first.
            self.move_to((self.parent / "_replaced").unique_child("_folder"))

    def move_files_into(self, target: StoragePath) -> None:
        """Recursively move data files into `target`, preserving relative paths. Resumable."""
        for name in self.names():
            if not (self / name).is_file():
                (self / name).move_files_into(target / name)
            elif not name.startswith(("_", ".")):
                (self / name).move_to(target / name)

    @contextmanager
    def temporary_child(self, label: str) -> Iterator[StoragePath]:
        """Create a temporary subfolder and delete it when the block exits."""
        temp_folder = self.unique_child(label)
        temp_folder.make_folder()
        try:
            yield temp_folder
        finally:
            self._fs.delete(temp_folder._path, True)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder that all executors can reach and that outlives them: `spark.checkpoint.dir`.

    Only a session on a single machine falls back to a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return StoragePath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise SmelteryError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return StoragePath(spark, f"file:{_local_temp_folder().name}")


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="smeltery-")


@contextmanager
def tidying() -> Iterator[None]:
    """Delete the working folders this thread creates in the block on exit, even after a failure.

    DataFrames backed by those folders cannot be used afterwards. Blocks may be nested, and a
    function that returns no such DataFrame may be decorated with `@tidying()`.
    """
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            yield
        finally:
            _CLEANUP_STACK.reset(token)


def working_folder(spark: SparkSession, label: str) -> StoragePath:
    """Return a unique path in shared storage, cleaned up by the enclosing `tidying` block, if any."""
    shared_folder = get_shared_folder(spark)
    cleanup_stack = _CLEANUP_STACK.get()
    if cleanup_stack is None:
        return shared_folder.unique_child(label)
    return cleanup_stack.enter_context(shared_folder.temporary_child(label)) / "rows"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet in a new working folder and read them back.

    This truncates lineage, freezes the results of non-deterministic steps, and survives executor
    loss. Parquet preserves column pruning and provides size statistics for later joins.
    """
    spark = rows.sparkSession
    folder = str(working_folder(spark, label))
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
