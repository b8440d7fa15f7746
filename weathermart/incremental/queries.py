"""Run the incremental loads in scratch space: write the snapshot, then apply the deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from weathermart.operators.numbering import FIRST_ID
from weathermart.plans.sales import SALE_ID, clean_sales
from weathermart.plans.silver import WeatherMatch
from weathermart.plans.star import dim_product
from weathermart.plans.weather import WEATHER_COLUMNS
from weathermart.sources.feeds import Sources
from weathermart.sources.schemas import OBSERVATIONS
from weathermart.sources.scratch import scratch_path
from weathermart.sources.tables import read_observations, read_retail, read_table
