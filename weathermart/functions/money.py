"""Column expressions for prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName, as_column

_BIGINT_LIMIT = 2.0**63


def derive_quantity(price: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Compute the quantity purchased as price divided by unit price, rounded up.

    Precision depends on the input types, so 2.10 / 0.70 gives 4 for doubles and 3 for
    decimals. Returns null if the unit price is zero or the result overflows a 64-bit integer.
    """
    units = F.try_divide(price, unit_price)
    in_bigint_range = (units >= -_BIGINT_LIMIT) & (units < _BIGINT_LIMIT)
    return F.when(in_bigint_range, F.ceil(units).try_cast("bigint"))


def round_money(price: ColumnOrName) -> Column:
    """Cast a price to a decimal, rounding its decimal representation half up to whole pence."""
    return as_column(price).try_cast("decimal(14, 2)")
