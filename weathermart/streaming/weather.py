"""Streaming job that builds daily weather from raw observation lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathermart.config import UK_RULES, Rules
from weathermart.functions.dates import month_start
from weathermart.plans.weather import (
    CORE_ELEMENTS,
    STATION_DAY_KEY,
    impute_and_label,
    convert_units,
    with_obs_day,
)
from weathermart.sources.schemas import ARRIVAL_ORDER
from weathermart.sources.stored import AppendTable, PartitionedTable
from weathermart.sources.weather_lines import (
    malformed_lines,
    parse_weather_lines,
    valid_readings,
)
from weathermart.streaming.runtime import StreamRun, cached

_MONTH_COLUMN = "month"


def daily_weather_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the station-day table, partitioned by ``month``, with each element's latest arrival."""
    return PartitionedTable(spark, path, _MONTH_COLUMN)


def track_daily_weather(
    lines_df: DataFrame,
    table: PartitionedTable,
    quarantine_table: AppendTable,
    run: StreamRun,
    rules: Rules = UK_RULES,
) -> StreamingQuery:
    """Upsert the latest value of each element per station and day, and quarantine malformed lines.

    Taking the latest arrival is order-independent and idempotent, so out-of-order files and
    replayed batches do not affect the result.
    """
    parsed_df = parse_weather_lines(lines_df)

    def aggregate_latest(df: DataFrame) -> DataFrame:
        return _aggregate_latest_per_day(df, rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write_load(malformed_lines(batch_df), batch_id)
        with cached(aggregate_latest(_pivot_readings(batch_df))) as changes_df:
            table.upsert(changes_df, STATION_DAY_KEY, aggregate_latest)

    table.declare(aggregate_latest(_pivot_readings(parsed_df)).schema)
    quarantine_table.declare(malformed_lines(parsed_df).schema)
    return run.for_each_batch(parsed_df, process_batch)


def _pivot_readings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid reading, with its arrival metadata and value in its element's column."""
    reading_struct = F.struct(*ARRIVAL_ORDER, "obs_value")
    element_columns = [
        F.when(F.col("element_code") == code, reading_struct).alias(f"last_{measure}")
        for code, measure in CORE_ELEMENTS.items()
    ]
    return with_obs_day(valid_readings(parsed_df)).select(
        *STATION_DAY_KEY, *element_columns
    )


def _aggregate_latest_per_day(readings_df: DataFrame, rules: Rules) -> DataFrame:
    columns = {measure: f"last_{measure}" for measure in CORE_ELEMENTS.values()}
    latest_df = readings_df.groupBy(STATION_DAY_KEY).agg(
        *[F.max(c).alias(c) for c in columns.values()]
    )
    measures_df = latest_df.withColumns(
        {measure: F.col(c)["obs_value"] for measure, c in columns.items()}
    )
    return impute_and_label(convert_units(measures_df), rules).withColumn(
        _MONTH_COLUMN, month_start("obs_day")
    )
