"""Output sinks: Parquet datasets and folder-, catalog- and connector-backed warehouses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from weathermart.session import limit_split_size, run_concurrently
from weathermart.sources.scratch import LARGE_DICTIONARY_OPTIONS


def compression(spark: SparkSession, file_format: str = "parquet") -> dict[str, str]:
    """Return Parquet compression options, using Zstandard unless the session sets a codec."""
    codec = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return (
        {"parquet.compression": codec, **LARGE_DICTIONARY_OPTIONS}
        if file_format == "parquet"
        else {}
    )


def sink_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
    clustered: bool = False,
) -> None:
    """Overwrite a Parquet dataset, or with ``keep_other_partitions`` only the partitions in ``df``.

    Partitioned writes are rebalanced first, so small partitions get one file and skewed ones are
    split across tasks. Set ``clustered`` to skip the shuffle if rows are already grouped by partition.
    """
    if partition_by:
        # Limit the split size because the writer sorts each task's rows by partition.
        limit_split_size(df.sparkSession)
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and not clustered else df
    )
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.options(**compression(df.sparkSession)).partitionBy(*partition_by).parquet(
        path
    )


class Warehouse(Protocol):
    """Interface for reading and writing tables by name."""

    def overwrite(self, name: str, table: DataFrame) -> None:
        """Create or replace a table."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table by name."""


@dataclass(frozen=True)
class FolderWarehouse:
    """Stores one dataset per table under ``path``, in any self-describing file format."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def overwrite(self, name: str, table: DataFrame) -> None:
        options = {**compression(table.sparkSession, self.format), **self.options}
        table.write.options(**options).save(
            f"{self.path}/{name}", self.format, "overwrite"
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.options(**self.options).load(
            f"{self.path}/{name}", self.format
        )


@dataclass(frozen=True)
class CatalogWarehouse:
    """Stores tables in an existing ``database`` in the session catalog."""

    database: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def overwrite(self, name: str, table: DataFrame) -> None:
        writer = table.write.options(**self.options)
        writer.saveAsTable(f"{self.database}.{name}", self.format, "overwrite")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class ConnectorWarehouse:
    """Stores tables via ``jdbc`` or any Spark connector that takes the table name as an option.

    ``options`` holds connection details and credentials, so it is excluded from ``repr``.
    ``table_prefix``, such as a schema name and a dot, is prepended to each table name.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"
    table_prefix: str = ""

    def overwrite(self, name: str, table: DataFrame) -> None:
        table.write.format(self.format).options(**self._options_for(name)).mode(
            "overwrite"
        ).save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.format).options(**self._options_for(name)).load()

    def _options_for(self, name: str) -> dict[str, str]:
        return {**self.options, self.table_option: self.table_prefix + name}


def sink_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Overwrite several tables concurrently. The writes are not atomic across tables."""
    run_concurrently(
        spark, [partial(warehouse.overwrite, name, df) for name, df in tables.items()]
    )
