"""Numeric helpers and aggregates that return null where Spark's built-ins would raise."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName, as_column

_MIN_MAGNITUDE = 1e4


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    number = as_column(value)
    return (number > -math.inf) & (number < math.inf)


def varies(value: ColumnOrName) -> Column:
    """Aggregate: whether the group has at least two distinct values, using exact comparison."""
    return F.min(value) < F.max(value)


def sums_exceed_rounding_error(total: ColumnOrName, term_count: ColumnOrName) -> Column:
    """Aggregate: whether sums of ``term_count`` terms differ by more than floating-point error.

    A floating-point sum depends on summation order, by up to one unit in the last place (ULP) per
    term. The ``_MIN_MAGNITUDE`` lower bound allows for cancellation between typical-sized terms.
    """
    error_scale = F.max(
        as_column(term_count) * F.greatest(F.abs(total), F.lit(_MIN_MAGNITUDE))
    )
    return F.max(total) - F.min(total) > 2 * sys.float_info.epsilon * error_scale


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), correlation)


def geometric_mean_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Aggregate: the geometric mean of the ratio of two positive columns, skipping nulls."""
    return F.exp(F.avg(F.ln(numerator) - F.ln(denominator)))
