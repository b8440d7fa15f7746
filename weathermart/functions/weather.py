"""Column expressions for converting, imputing and categorising weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, Rules
from weathermart.functions import ColumnOrName, as_column

HOT, MILD, COLD = "Hot", "Mild", "Cold"
RAINY, DRY = "Rainy", "Dry"


def scale_tenths(value: ColumnOrName) -> Column:
    """Convert tenths of a unit, as stations report them, to whole units."""
    return as_column(value) / 10.0


def fill_missing(value: ColumnOrName, default: float | None) -> Column:
    """Replace null and NaN with ``default``."""
    fallback = F.lit(default).cast("double")
    return F.coalesce(F.nanvl(value, fallback), fallback)


def backfill_mean_temp(
    mean_temp: ColumnOrName, max_temp: ColumnOrName, min_temp: ColumnOrName
) -> Column:
    """Fill a null mean temperature with the midpoint of max and min, rounded to one decimal."""
    return F.coalesce(
        mean_temp, F.round((as_column(max_temp) + as_column(min_temp)) / 2, 1)
    )


def temp_category(mean_temp: ColumnOrName, rules: Rules = UK_RULES) -> Column:
    """Categorise a mean temperature as ``Hot``, ``Mild`` or ``Cold``."""
    temp = as_column(mean_temp)
    return (
        F.when(temp.isNull(), rules.unknown_temp_label)
        .when(temp >= rules.hot_from, HOT)
        .when(temp <= rules.cold_up_to, COLD)
        .otherwise(MILD)
    )


def rain_category(precipitation: ColumnOrName) -> Column:
    """Categorise precipitation as ``Rainy`` if positive, otherwise ``Dry`` (including null)."""
    return F.when(as_column(precipitation) > 0, RAINY).otherwise(DRY)
