"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the sales when every lookup partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the web UI; use the event logs to inspect jobs.
    "spark.ui.enabled": "false",
}

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# A Parquet split of this size expands to a few hundred megabytes in memory.
MAX_SPLIT_BYTES = 16 << 20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit``."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def limit_split_size(spark: SparkSession) -> None:
    """Cap the input split size so a task can sort in memory, unless it is already configured.

    Rows are twenty times larger in memory than in Parquet, so sorts spill at Spark's default size.
    """
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, str(MAX_SPLIT_BYTES))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently, so small jobs do not leave the cluster idle.

    All actions finish before this returns or raises, so it is safe to retry. Each action
    inherits the caller's session, job group and scratch scope.
    """

    def run_in_session(action: Callable[[], T]) -> T:
        # A new thread has no active session, so it cannot resolve session-registered data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]
