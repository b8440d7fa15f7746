"""Column expressions for parsing, normalising and formatting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.functions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1f" and hexadecimal.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def fixed_field(
    line: ColumnOrName, start: int, length: int, data_type: str = "string"
) -> Column:
    """Extract, trim and cast a fixed-width field of ``length`` characters at 1-based ``start``.

    Blank string fields become empty strings. Blank or malformed numeric fields become null.
    """
    field = F.trim(F.substring(line, start, length))
    if data_type == "string":
        return field
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast(data_type))


def normalize_key(name: ColumnOrName) -> Column:
    """Lowercase a name and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(name))


def prefixed_id(prefix: str, number: ColumnOrName) -> Column:
    """Format a surrogate key as ``prefix`` followed by the unpadded number."""
    return F.concat(F.lit(prefix), as_column(number).cast("string"))


def parse_id_number(prefix: str, key: ColumnOrName) -> Column:
    """Parse a key's numeric suffix for sorting, since as strings ``prod_1000`` < ``prod_999``."""
    return F.substr(key, F.lit(len(prefix) + 1)).cast("bigint")
