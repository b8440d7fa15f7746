"""File system metadata operations using Spark's Hadoop configuration."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class ManagedFolder:
    """A newly created, uniquely named folder. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._system.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def escape_glob_path(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob_path(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. Raise ``OSError`` rather than overwrite."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def same_system(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are on the same file system."""
    return (
        _resolve_hadoop_path(spark, one)[0]
        .getUri()
        .equals(_resolve_hadoop_path(spark, other)[0].getUri())
    )


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Create or overwrite a small marker file that records job state."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(note.encode()))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
