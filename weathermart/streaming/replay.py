"""Replay stored deliveries to a streaming job as landing files, for backfills and testing."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathermart.functions import ColumnOrName, as_column
from weathermart.sources import filesystem
from weathermart.sources.scratch import scratch_path
from weathermart.sources.sinks import sink_parquet
from weathermart.streaming.runtime import StreamRun, read_file_stream


class ReplayFeed(NamedTuple):
    """Rows to replay, and the column that assigns each row to a landing file."""

    rows: DataFrame
    file: ColumnOrName = "file_name"


def replay(
    job: Callable[..., StreamingQuery], feeds: Sequence[ReplayFeed], num_rounds: int = 2
) -> None:
    """Publish the files of ``feeds`` in rounds, running ``job`` from its checkpoint after each.

    ``job`` is called with one streaming DataFrame per feed and the keyword argument ``run``.
    """
    spark = feeds[0].rows.sparkSession
    run = StreamRun(scratch_path(spark, "checkpoint"))
    publishers = [_FeedPublisher(feed) for feed in feeds]
    for remaining_rounds in range(num_rounds, 0, -1):
        for publisher in publishers:
            publisher.land_share(remaining_rounds)
        job(*[publisher.stream for publisher in publishers], run=run).awaitTermination()


class _FeedPublisher:
    """Stages a feed's files in an outbox, then moves the finished files to the landing folder."""

    def __init__(self, feed: ReplayFeed):
        self._spark = feed.rows.sparkSession
        outbox_path = scratch_path(self._spark, "outbox")
        deliveries_df = feed.rows.withColumn("delivery", _sanitize_file_name(feed.file))
        sink_parquet(deliveries_df, outbox_path, ["delivery"])
        self._waiting = filesystem.glob(self._spark, outbox_path, "delivery=*")

        self._landing = scratch_path(self._spark, "landing")
        filesystem.make_folder(self._spark, self._landing)
        self.stream = read_file_stream(self._spark, self._landing, feed.rows.schema)

    def land_share(self, remaining_rounds: int) -> None:
        num_paths = math.ceil(len(self._waiting) / remaining_rounds)
        paths_to_publish, self._waiting = (
            self._waiting[:num_paths],
            self._waiting[num_paths:],
        )
        for path in paths_to_publish:
            filesystem.move(
                self._spark, path, f"{self._landing}/{path.rsplit('/', 1)[-1]}"
            )


def _sanitize_file_name(file_col: ColumnOrName) -> Column:
    """Return a filesystem-safe name that roughly preserves the original sort order."""
    name = as_column(file_col).cast("string")
    safe_prefix = F.regexp_replace(F.substring(name, 1, 64), r"\W", "_")
    return F.concat_ws("-", safe_prefix, F.hex(F.xxhash64(name)))
