"""Column expressions that use only built-in Spark functions and never fail on malformed values."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one JSON string, as ``lit`` makes a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
