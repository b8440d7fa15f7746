"""Map surrogate keys between full refreshes, each of which reassigns all IDs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.rows import union_all, hash_128
from weathermart.plans.sales import SALE_ID
from weathermart.plans.star import DIMENSION_KEYS, FACT_TABLE, PRODUCT_KEY, Dimensions
from weathermart.sources.schemas import RETAIL
from weathermart.sources.scratch import materialize

# Columns that identify a row of each table across refreshes.
_NATURAL_KEYS = {
    FACT_TABLE: RETAIL.names,
    "dim_product": list(PRODUCT_KEY),
    "dim_supermarket": ["supermarket_name"],
    "dim_station": ["city_clean"],
    "dim_date": ["full_date"],
}
_CITY_WEEK_KEY = ["city_clean", "_week"]


@dataclass(frozen=True)
class RefreshSnapshot:
    """Output of one full refresh. Uses silver because the fact table lacks the text columns."""

    silver: DataFrame
    dimensions: Dimensions

    def members(self, table: str, id_alias: str) -> DataFrame:
        """Return the natural key of each row in ``table`` and its ID cast to string."""
        df = self.silver if table == FACT_TABLE else self.dimensions[table]
        member_id = (
            F.col(DIMENSION_KEYS.get(table, SALE_ID)).cast("string").alias(id_alias)
        )
        return df.select(*_NATURAL_KEYS[table], member_id)


def build_key_crosswalk(before: RefreshSnapshot, after: RefreshSnapshot) -> DataFrame:
    """Return ``old_id`` and ``new_id`` for every ``added``, ``removed`` or ``rekeyed`` row.

    Natural keys are unique, so the joins have no key skew. Sales are shuffled and joined on the
    ``hash_128`` of their natural key, and only for city-weeks that changed.
    """
    before, after = _filter_changed_city_weeks(before, after)
    change_type = F.when(F.isnull("old_id"), "added").when(
        F.isnull("new_id"), "removed"
    )

    def diff_ids(table: str) -> DataFrame:
        old_df = before.members(table, "old_id")
        new_df = after.members(table, "new_id")
        join_keys = _NATURAL_KEYS[table]
        if table == FACT_TABLE:
            hash_cols = hash_128(join_keys)
            old_df = old_df.withColumns(hash_cols)
            new_df = new_df.withColumns(hash_cols)
            join_keys = list(hash_cols)
        changed_df = old_df.join(new_df, join_keys, "full").filter(
            "NOT old_id <=> new_id"
        )
        return changed_df.select(F.lit(table).alias("table_name"), "old_id", "new_id")

    crosswalk_df = union_all([diff_ids(table) for table in _NATURAL_KEYS])
    return crosswalk_df.withColumn("change_type", change_type.otherwise("rekeyed"))


def _filter_changed_city_weeks(*snapshots: RefreshSnapshot) -> list[RefreshSnapshot]:
    """Filter two snapshots to the city-weeks whose sales or sale IDs differ."""
    hash_cols = hash_128([*RETAIL.names, SALE_ID])
    week = F.floor(F.unix_date("capture_date") / 7)
    sales_dfs = [snapshot.silver.withColumn("_week", week) for snapshot in snapshots]
    hashed_df = union_all(
        [
            df.withColumns(hash_cols).select(*_CITY_WEEK_KEY, *hash_cols)
            for df in sales_dfs
        ]
    )
    # IDs are unique within a refresh, so only rows present in both snapshots cancel under XOR.
    xor_df = hashed_df.groupBy(_CITY_WEEK_KEY).agg(
        F.array(*map(F.bit_xor, hash_cols)).alias("bits")
    )
    changed_weeks_df = materialize(
        xor_df.filter("bits != array(0L, 0L)").drop("bits"), "weeks"
    )
    return [
        replace(
            snapshot,
            silver=join_lookup(df, changed_weeks_df, _CITY_WEEK_KEY, "left_semi"),
        )
        for snapshot, df in zip(snapshots, sales_dfs)
    ]
