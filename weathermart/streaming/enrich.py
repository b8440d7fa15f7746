"""Streaming jobs that enrich sales with weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathermart.functions.weather import rain_category, scale_tenths
from weathermart.operators.joins import join_lookup
from weathermart.operators.rows import OCCURRENCE_COUNT, count_occurrences
from weathermart.plans.sales import complete_rows
from weathermart.plans.silver import CITY_DAY_KEY, MATCHED, with_match_outcome
from weathermart.plans.weather import join_weather_city, with_obs_day
from weathermart.sources.scratch import materialize, scratch_scope
from weathermart.sources.stored import AppendTable
from weathermart.streaming.runtime import StreamRun, cached
from weathermart.streaming.tables import DatePartitionedLog

_SALE_COLUMNS = ["file_name", "line_no", *CITY_DAY_KEY, "price_gbp"]
_RAIN_COLUMNS = ["station_id", "precipitation", "rain_category"]


def enrich_sales(
    deliveries: DataFrame,
    lookup_df: DataFrame,
    city_weather_df: DataFrame,
    matched_table: AppendTable,
    unmatched_table: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Join complete sales to station and stored weather, routing unmatched rows aside with a reason."""
    sales_df = complete_rows(deliveries).select(_SALE_COLUMNS)

    # Join per micro-batch so that skewed keys can be salted if the lookup is too large to broadcast.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_match_outcome(batch_df, lookup_df, city_weather_df)
        ) as enriched_df:
            matched_table.write_load(
                enriched_df.filter(F.col("outcome") == MATCHED), batch_id
            )
            unmatched_table.write_load(
                enriched_df.filter(F.col("outcome") != MATCHED), batch_id
            )

    empty_sales_df = lookup_df.sparkSession.createDataFrame([], sales_df.schema).limit(
        0
    )
    output_schema = with_match_outcome(
        empty_sales_df, lookup_df.limit(0), city_weather_df.limit(0)
    ).schema
    matched_table.declare(output_schema)
    unmatched_table.declare(output_schema)
    return run.for_each_batch(sales_df, process_batch)


def join_sales_rain(
    deliveries: DataFrame,
    observations: DataFrame,
    lookup_df: DataFrame,
    output_table: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Join sales to rain readings on city and day and append the matches, in any arrival order.

    Both streams run in one query, each with a date-partitioned log in the checkpoint directory.
    A micro-batch joins its new sales to all readings so far, and its new readings to earlier
    sales, so every pair is emitted exactly once.
    """
    sales_df = complete_rows(deliveries).select(_SALE_COLUMNS)
    readings_df = _extract_rain_readings(observations)
    sales_log = DatePartitionedLog(output_table.spark, f"{run.checkpoint}/seen_sales")
    rain_log = DatePartitionedLog(output_table.spark, f"{run.checkpoint}/seen_rain")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_sale = F.isnull("station_id")
        rain_df = join_weather_city(
            batch_df.filter(~is_sale).select(readings_df.columns), lookup_df
        )
        with scratch_scope(output_table.spark):
            new_sales_df = materialize(
                batch_df.filter(is_sale).select(sales_df.columns), "new_sales"
            )
            new_rain_df = materialize(count_occurrences(rain_df), "new_rain")
            sales_log.write_batch(new_sales_df, batch_id)
            rain_log.write_batch(new_rain_df, batch_id)
            all_rain_df = rain_log.on_dates_of(new_sales_df, before=batch_id + 1)
            prior_sales_df = sales_log.on_dates_of(new_rain_df, before=batch_id)
            joined_df = _join_sales_to_readings(new_sales_df, all_rain_df).union(
                _join_sales_to_readings(prior_sales_df, new_rain_df)
            )
            output_table.write_load(joined_df, batch_id)

    combined_df = sales_df.unionByName(readings_df, allowMissingColumns=True)
    output_table.declare(combined_df.schema)
    return run.for_each_batch(combined_df, process_batch)


def _extract_rain_readings(observations: DataFrame) -> DataFrame:
    readings_df = observations.filter("element_code = 'PRCP' AND obs_value IS NOT NULL")
    precipitation_mm = scale_tenths("obs_value")
    return (
        with_obs_day(readings_df)
        .filter(F.isnotnull("obs_day") & F.isnotnull("station_id"))
        .select(
            F.col("obs_day").alias("capture_date"),
            "station_id",
            precipitation_mm.alias("precipitation"),
            rain_category(precipitation_mm).alias("rain_category"),
        )
    )


def _join_sales_to_readings(sales_df: DataFrame, rain_df: DataFrame) -> DataFrame:
    """Join sales to deduplicated readings, then explode each match by its occurrence count."""
    return (
        join_lookup(sales_df, rain_df, CITY_DAY_KEY)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), OCCURRENCE_COUNT)))
        .select(*_SALE_COLUMNS, *_RAIN_COLUMNS)
    )
