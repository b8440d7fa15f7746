"""Scratch storage for intermediate results, under the shared ``spark.checkpoint.dir`` directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from weathermart.sources.filesystem import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Product names exceed Parquet's default dictionary page size, causing a fallback to plain encoding.
LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(4 << 20)}
# Parquet v2 uses delta encoding, which suits ascending numbers and sorted strings.
_COMPACT_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    **LARGE_DICTIONARY_OPTIONS,
}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(
    df: DataFrame, label: str = "table", compact: bool = False
) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame backed by the written files.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. Using
    Parquet also enables column pruning and gives the optimizer size statistics for choosing
    broadcast joins. Use ``compact`` for tables with many narrow rows, such as sales.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**(_COMPACT_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    It is cleaned up when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = _current_scope.get() or _get_run_folder(spark, _get_scratch_root(spark))
    return f"{folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written by a job stage or micro-batch when the context exits."""
    folder = ManagedFolder(spark, _get_scratch_root(spark), "weathermart")
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    folder = ManagedFolder(spark, root, "weathermart")
    folder.remove_on_exit()
    return folder.path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weathermart-"))
    return sc.getCheckpointDir()
