"""Date expressions, all independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName, as_column

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def parse_compact_date(value: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` number as a date, returning null if it is invalid.

    Arithmetic is several times cheaper than a date parser. An out-of-range day or month is
    detected because the resulting date does not fall in the input month.
    """
    number = as_column(value).try_cast("int")
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    first_of_month = F.make_date(year, F.when(month.between(1, 12), month), F.lit(1))
    parsed_date = F.date_add(first_of_month, number % 100 - 1)
    return F.when(
        year.between(1000, 9999) & (F.month(parsed_date) == month), parsed_date
    )


def as_date(value: ColumnOrName) -> Column:
    """Cast a date, timestamp or ISO string to a date, returning null if the cast fails."""
    return as_column(value).try_cast("date")


def day_name(date_col: ColumnOrName) -> Column:
    """Return the three-letter English weekday abbreviation."""
    return F.get(F.lit(DAY_NAMES), F.weekday(date_col))


def weekend_flag(date_col: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null dates."""
    return F.when(F.weekday(date_col) >= DAY_NAMES.index("Sat"), 1).otherwise(0)


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_parts(date_col: ColumnOrName) -> list[Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
    ]


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
