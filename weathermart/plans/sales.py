"""Transform raw retail rows into cleaned, deduplicated sales with sequential IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import as_date, day_name, weekend_flag
from weathermart.functions.money import derive_quantity
from weathermart.functions.text import normalize_key
from weathermart.operators.codebook import Codebook
from weathermart.operators.numbering import assign_row_ids
from weathermart.operators.ranges import count_occurrences_in_ranges
from weathermart.operators.rows import (
    OCCURRENCE_COUNT,
    deduplicate_and_drop,
    drop_null_rows,
)
from weathermart.operators.sizing import MANY_RANGES, range_count
from weathermart.sources.schemas import RETAIL

SALE_ID = "transc_id"
SALE_ID_PREFIX = "transc_"

# Identifies a product listing at one supermarket.
LISTING_KEY = ["supermarket_name", "product_name", "unit"]
# Text columns describing the product and supermarket. They account for most of a row's size.
DESCRIPTION_COLUMNS = ("supermarket_name", "product_name", "category_name", "unit")
# Sorting by these columns improves compression: adjacent rows then differ mostly in the rest.
_COMPRESSION_SORT_COLUMNS = (
    "product_name",
    "category_name",
    "unit",
    "supermarket_name",
    "price_unit_gbp",
)
# Budget for the total days spanned by all range partitions. ID assignment needs one offset per
# partition, day and supermarket.
_RANGE_DAYS = 50_000


def get_sale_sort_columns(retail: DataFrame) -> list[str]:
    """Return the sort columns for sales: date, the other retail columns, then any extra columns.

    The order depends only on column names, so a file's column order does not affect the IDs.
    """
    extra_cols = sorted(
        name for name in map(str.lower, retail.columns) if name not in RETAIL.names
    )
    return [
        "capture_date",
        *[name for name in RETAIL.names if name != "capture_date"],
        *extra_cols,
    ]


def with_sale_fields(df: DataFrame) -> DataFrame:
    """Add the quantity, calendar columns and city join key to retail rows."""
    sale_date = as_date("capture_date")
    return df.withColumns(
        {
            "capture_date": sale_date,
            "quantity": derive_quantity("price_gbp", "price_unit_gbp"),
            "day_name": day_name(sale_date),
            "is_weekend": weekend_flag(sale_date),
            "city_clean": normalize_key("city"),
        }
    )


def complete_rows(retail: DataFrame) -> DataFrame:
    """Drop rows with nulls and add the sale fields, without deduplicating.

    This avoids a shuffle and is sufficient for computing minimums and distinct values.
    """
    return with_sale_fields(drop_null_rows(retail))


def distinct_sales(
    retail: DataFrame, keep_cols: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Return deduplicated sales without IDs. Rows that differ only in city spelling stay distinct.

    ``keep_cols`` lists the ``DESCRIPTION_COLUMNS`` to return. The others are dropped but still
    form part of the deduplication key.
    """
    drop_cols = [name for name in DESCRIPTION_COLUMNS if name not in keep_cols]
    if drop_cols:
        return with_sale_fields(deduplicate_and_drop(drop_null_rows(retail), drop_cols))
    # Cluster sales by product so that partial aggregation shrinks later per-product shuffles.
    df = _reorder_for_compression(drop_null_rows(retail))
    counts_df = count_occurrences_in_ranges(
        df, df.columns, range_count(retail), _build_codebook(retail)
    )
    return with_sale_fields(counts_df.select(retail.columns))


def clean_sales(retail: DataFrame, by_day: bool = False) -> DataFrame:
    """Return deduplicated sales with a gapless ``transc_id`` that is independent of input order."""
    return to_clean_sales(deduplicate_with_sale_ids(retail, by_day))


def deduplicate_with_sale_ids(retail: DataFrame, by_day: bool = False) -> DataFrame:
    """Materialize the distinct null-free rows with their ``OCCURRENCE_COUNT`` and ``transc_id``.

    Large tables are clustered by product, so each file covers few products over many days. A
    product name is then stored, and shuffled to the product dimension, once rather than every few
    days. ``by_day`` clusters by date instead, which suits tables that are partitioned or
    aggregated by date. Both layouts contain the same rows.
    """
    df = _reorder_for_compression(drop_null_rows(retail))
    sort_cols = get_sale_sort_columns(retail)
    num_ranges = range_count(retail)
    range_cols = sort_cols
    spread_cols = []
    if (
        num_ranges >= MANY_RANGES
        and not by_day
        and dict(retail.dtypes).get("capture_date") == "date"
    ):
        date_bucket = F.floor(
            F.unix_date("capture_date") / max(1, _RANGE_DAYS // num_ranges)
        )
        df = df.withColumn("_period", date_bucket)
        spread_cols = sort_cols[:2]
        range_cols = ["_period", *sort_cols[2:], *spread_cols]
    counts_df = count_occurrences_in_ranges(
        df, range_cols, num_ranges, _build_codebook(retail)
    )
    counts_df = counts_df.select(*retail.columns, OCCURRENCE_COUNT)
    return assign_row_ids(
        counts_df, sort_cols, SALE_ID, SALE_ID_PREFIX, spread=spread_cols
    )


def to_clean_sales(deduplicated_df: DataFrame) -> DataFrame:
    """Convert the output of ``deduplicate_with_sale_ids`` to the clean sales schema."""
    sales = with_sale_fields(deduplicated_df.drop(OCCURRENCE_COUNT))
    return sales.select(*[name for name in sales.columns if name != SALE_ID], SALE_ID)


def delay_days() -> Column:
    """Return the number of days between a delivered row's sale date and its file's landing date."""
    return F.datediff(F.col("landed_at").cast("date"), "capture_date")


def sale_aggregates() -> list[Column]:
    """Return the ``transactions`` and ``revenue`` aggregates for individual sales."""
    return [F.count("*").alias("transactions"), F.sum("price_gbp").alias("revenue")]


def rollup_aggregates() -> list[Column]:
    """Return the ``transactions`` and ``revenue`` aggregates for pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in ("transactions", "revenue")]


def _build_codebook(retail: DataFrame) -> Codebook:
    """Build a dictionary encoding, omitting product names as their cardinality grows with the data."""
    return Codebook.of(
        retail, [*_COMPRESSION_SORT_COLUMNS[1:], "price_gbp", "capture_date", "city"]
    )


def _reorder_for_compression(retail: DataFrame) -> DataFrame:
    return retail.select(
        *_COMPRESSION_SORT_COLUMNS,
        *[
            name
            for name in retail.columns
            if name.lower() not in _COMPRESSION_SORT_COLUMNS
        ],
    )
