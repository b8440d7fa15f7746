"""Single-writer streaming tables, laid out so that per-batch cost does not grow with history.

Micro-batches run sequentially, so each one can address the earlier directories it needs directly,
without listing the rest.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.changes import values_of
from weathermart.sources import filesystem
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.stored import AppendTable, StoredTable

_DATE_COLUMN = "capture_date"


@dataclass(frozen=True)
class DatePartitionedLog(StoredTable):
    """An append-only table partitioned by ``capture_date`` and then by batch ID."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. A replayed batch overwrites its own partitions."""
        self.declare(df.schema)
        batch_df = df.withColumn("batch", F.lit(batch_id))
        sink_parquet(
            batch_df, self.path, [_DATE_COLUMN, "batch"], keep_other_partitions=True
        )
        filesystem.write_marker(self.spark, f"{self.path}/_finished/{batch_id}")

    def on_dates_of(self, df: DataFrame, before: int) -> DataFrame:
        """Read the date partitions present in ``df``, limited to batch IDs below ``before``."""
        dates = ",".join(values_of(df, _DATE_COLUMN))
        return self._read(
            filesystem.glob(self.spark, self.path, f"{_DATE_COLUMN}={{{dates}}}"),
            before,
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        commit_markers = filesystem.glob(self.spark, self.path, "_finished/*")
        return self._read([self.path], len(commit_markers))

    def _read(self, paths: list[str], before: int) -> DataFrame:
        reader = self.spark.read.schema(self.schema().add("batch", "long"))
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.filter(F.col("batch") < before).select(self.schema().names)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per key, stored as per-batch deltas and combined by ``merge`` on read.

    Compaction is tiered: every ``fan_in``-th batch compacts the batches since the previous such
    batch into its own load, and likewise for each power of ``fan_in``. This keeps both read and
    write amplification logarithmic in the number of batches.
    """

    loads: AppendTable
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes. Replaying a batch is idempotent."""
        ids_to_compact = set(self.live_loads(batch_id)) - set(
            self.live_loads(batch_id + 1)
        )
        df = (
            changes_df.unionByName(self.loads.read(sorted(ids_to_compact)))
            if ids_to_compact
            else changes_df
        )
        self.loads.write_load(self.merge(df), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        num_batches = max(self.loads.loads(), default=-1) + 1
        return self.merge(self.loads.read(self.live_loads(num_batches)))

    def live_loads(self, num_batches: int) -> list[int]:
        """Return the load IDs covering the first ``num_batches`` batches. Superseded loads may be archived."""
        load_ids, span = [], 1
        while num_batches:
            while num_batches % (span * self.fan_in) == 0:
                span *= self.fan_in
            load_ids.append(num_batches - 1)
            num_batches -= span
        return load_ids
