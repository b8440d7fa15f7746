"""Streaming jobs over retail deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathermart.functions.dates import month_start
from weathermart.operators.changes import rows_not_in
from weathermart.operators.rows import drop_null_rows
from weathermart.plans.sales import (
    LISTING_KEY,
    complete_rows,
    delay_days,
    rollup_aggregates,
)
from weathermart.plans.silver import CITY_DAY_KEY
from weathermart.sources.schemas import ARRIVAL_ORDER, RETAIL
from weathermart.sources.stored import AppendTable, PartitionedTable
from weathermart.streaming.runtime import StreamRun, cached
from weathermart.streaming.tables import DatePartitionedLog, MergeOnReadTable

ALLOWED_LATENESS_DAYS = 7


def append_clean_sales(
    deliveries: DataFrame, table: DatePartitionedLog, run: StreamRun
) -> StreamingQuery:
    """Deduplicate and append complete retail rows, however late the duplicates arrive."""
    sales_df = complete_rows(deliveries.select(RETAIL.names))
    table.declare(sales_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = table.on_dates_of(incoming_df, before=batch_id)
            table.write_batch(
                rows_not_in(incoming_df, existing_df, RETAIL.names), batch_id
            )

    return run.for_each_batch(sales_df, process_batch)


def revenue_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of totals per city and day, partitioned by ``month``."""
    return PartitionedTable(spark, path, "month")


def track_city_revenue(
    deliveries: DataFrame,
    totals_table: PartitionedTable,
    late_table: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain ``transactions``, ``revenue`` and the ``late_rows`` count per city and day.

    Rows that land more than a week after the sale go to ``late_table`` instead of the totals.
    Lateness is based on each row's own landing time, so a backfill gives the same results.
    Each total stores the last batch ID applied to it, which makes replays idempotent.
    """
    sales_df = complete_rows(deliveries)
    is_late = delay_days() > ALLOWED_LATENESS_DAYS

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.groupBy(CITY_DAY_KEY).agg(
            F.count_if(~is_late).alias("transactions"),
            F.sum(F.when(is_late, 0.0).otherwise(F.col("price_gbp"))).alias("revenue"),
            F.count_if(is_late).alias("late_rows"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            month_start("capture_date").alias(totals_table.partition),
        )

    def merge_totals(partial_totals_df: DataFrame) -> DataFrame:
        return partial_totals_df.groupBy(*CITY_DAY_KEY, totals_table.partition).agg(
            *rollup_aggregates(),
            F.sum("late_rows").alias("late_rows"),
            F.max("batch_id").alias("batch_id"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.write_load(
            batch_df.filter(is_late).select(deliveries.columns), batch_id
        )
        with cached(aggregate_batch(batch_df, batch_id)) as changes_df:
            if (
                totals_table.partitions_of(changes_df)
                .filter(F.col("batch_id") == batch_id)
                .isEmpty()
            ):
                totals_table.upsert(changes_df, CITY_DAY_KEY, merge_totals)

    totals_table.declare(aggregate_batch(sales_df, 0).schema)
    late_table.declare(deliveries.schema)
    return run.for_each_batch(sales_df, process_batch)


def price_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of current prices. ``arrival`` identifies the row that set each price."""
    return MergeOnReadTable(AppendTable(spark, path), _merge_prices)


def track_prices(
    deliveries: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the current unit price, price range and row count for each listing.

    The current price comes from the latest sale date, with ties broken by latest arrival,
    so a late-arriving older row never overwrites a newer one.
    """
    unit_price = F.col("price_unit_gbp")
    valid_df = drop_null_rows(deliveries, RETAIL.names).filter(unit_price > 0)
    changes_df = valid_df.select(
        *LISTING_KEY,
        unit_price.alias("current_price"),
        F.col("capture_date").alias("price_day"),
        unit_price.alias("lowest_price"),
        unit_price.alias("highest_price"),
        F.lit(1).cast("bigint").alias("rows_seen"),
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    table.loads.declare(changes_df.schema)
    return run.for_each_batch(changes_df, table.upsert)


def _merge_prices(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("price_day", "arrival", "current_price"))
    return versions.groupBy(LISTING_KEY).agg(
        latest["current_price"].alias("current_price"),
        latest["price_day"].alias("price_day"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
        F.sum("rows_seen").alias("rows_seen"),
        latest["arrival"].alias("arrival"),
    )
