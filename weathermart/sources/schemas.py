"""Schemas for the raw sources. Explicit schemas avoid an inference pass over the files."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class FixedField(NamedTuple):
    """A field in a fixed-width record. ``start`` is a 1-based character position."""

    name: str
    start: int
    length: int
    data_type: str = "string"


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RETAIL = _build_schema(
    supermarket_name=StringType(),
    product_name=StringType(),
    category_name=StringType(),
    unit=StringType(),
    price_gbp=DoubleType(),
    price_unit_gbp=DoubleType(),
    capture_date=DateType(),
    city=StringType(),
)

OBSERVATIONS = _build_schema(
    station_id=StringType(),
    obs_date=IntegerType(),
    element_code=StringType(),
    obs_value=IntegerType(),
    m_flag=StringType(),
    q_flag=StringType(),
    s_flag=StringType(),
    obs_time=IntegerType(),
)

GAZETTEER = _build_schema(
    city=StringType(),
    lat=DoubleType(),
    lng=DoubleType(),
    country=StringType(),
    admin_name=StringType(),
    population=LongType(),
)

# The subset of gazetteer columns used by the jobs.
TOWNS = StructType([GAZETTEER["city"], GAZETTEER["lat"], GAZETTEER["lng"]])

TEXT_LINES = _build_schema(raw_line=StringType())

# The fixed schema of Spark's binaryFile source. The content column is only read when selected.
FILE_LISTING = _build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

# Ingestion metadata: each row's source file, line number and landing time.
DELIVERY_METADATA = _build_schema(
    file_name=StringType(), line_no=LongType(), landed_at=TimestampNTZType()
)
ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")
RETAIL_DELIVERIES = StructType(DELIVERY_METADATA.fields + RETAIL.fields)
WEATHER_DELIVERIES = StructType(DELIVERY_METADATA.fields + TEXT_LINES.fields)

# Fixed-width record layout of the station list.
STATION_FIELDS = (
    FixedField("station_id", 1, 11),
    FixedField("latitude", 13, 8, "float"),
    FixedField("longitude", 22, 9, "float"),
    FixedField("elevation", 32, 6, "float"),
    FixedField("state", 39, 2),
    FixedField("name", 42, 30),
)
