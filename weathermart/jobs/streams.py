"""File-based streaming jobs. Each reads from ``landing`` and maintains tables under ``output``.

``ingest`` and ``ingest-weather`` read raw files and add ingestion metadata to each row. Their
output is the landing directory for the other streams, which need that metadata to break ties and
detect late data.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from weathermart.sources.schemas import (
    FILE_LISTING,
    RETAIL_DELIVERIES,
    TEXT_LINES,
    WEATHER_DELIVERIES,
)
from weathermart.sources.stored import AppendTable
from weathermart.streaming import sales, weather
from weathermart.streaming.ingest import ingest_lines, ingest_retail
from weathermart.streaming.runtime import StreamRun
from weathermart.streaming.tables import DatePartitionedLog


def ingest(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Ingest each new retail Parquet file once, adding file name, line number and landing time."""
    file_listing_df = run.watch(spark, landing, FILE_LISTING, "binaryFile")
    return ingest_retail(file_listing_df, AppendTable(spark, output), run)


def ingest_text(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Ingest each new weather CSV file once, as unparsed lines with ingestion metadata."""
    lines_df = run.watch(spark, landing, TEXT_LINES, "text")
    return ingest_lines(lines_df, AppendTable(spark, output), run)


def clean_sales(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Drop incomplete sales rows, deduplicate the rest and append them to ``output``."""
    deliveries_df = run.watch(spark, landing, RETAIL_DELIVERIES)
    return sales.append_clean_sales(
        deliveries_df, DatePartitionedLog(spark, output), run
    )


def city_revenue(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain revenue ``totals`` per city and day, routing late data to ``late_rows``."""
    totals_table = sales.revenue_table(spark, f"{output}/totals")
    late_rows_table = AppendTable(spark, f"{output}/late_rows")
    deliveries_df = run.watch(spark, landing, RETAIL_DELIVERIES)
    return sales.track_city_revenue(deliveries_df, totals_table, late_rows_table, run)


def prices(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest unit price for each listing."""
    deliveries_df = run.watch(spark, landing, RETAIL_DELIVERIES)
    return sales.track_prices(deliveries_df, sales.price_table(spark, output), run)


def daily_weather(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Update station ``days`` from ingested weather lines, routing bad lines to ``quarantine``."""
    days_table = weather.daily_weather_table(spark, f"{output}/days")
    lines_df = run.watch(spark, landing, WEATHER_DELIVERIES)
    return weather.track_daily_weather(
        lines_df, days_table, AppendTable(spark, f"{output}/quarantine"), run
    )


STREAM_JOBS = {
    "ingest": ingest,
    "ingest-weather": ingest_text,
    "clean-sales": clean_sales,
    "city-revenue": city_revenue,
    "prices": prices,
    "daily-weather": daily_weather,
}
