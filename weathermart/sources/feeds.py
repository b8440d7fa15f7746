"""The four input sources of the daily run and their file locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weathermart.session import run_concurrently
from weathermart.sources import files, schemas
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.tables import read_table


@dataclass(frozen=True)
class FeedFiles:
    """The name of each source's file, or folder of part files, in a landing or staging folder."""

    retail_transactions: str = "retail_transactions.parquet"
    weather_observations: str = "weather_observations.csv"
    station_lines: str = "station_lines.txt"
    city_gazetteer: str = "city_gazetteer.csv"

    def under(self, folder: str) -> "FeedFiles":
        """Return the full paths of the sources in ``folder``."""
        return FeedFiles(
            **{source: f"{folder}/{name}" for source, name in vars(self).items()}
        )


DEFAULT_FEED_FILES = FeedFiles()


def scan_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read a gazetteer CSV. It is small enough for one task, so multiline values are allowed."""
    towns = files.scan_csv_header(spark, path, schema=schemas.GAZETTEER, multiline=True)
    files.require_columns(path, towns.columns, schemas.TOWNS.names)
    return towns


@dataclass(frozen=True)
class Sources:
    """A full snapshot of the raw data."""

    retail_transactions: DataFrame
    weather_observations: DataFrame
    station_lines: DataFrame
    city_gazetteer: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the snapshot from a folder of Parquet tables."""
        return cls(
            **{
                name: read_table(spark, data_dir, name)
                for name in vars(DEFAULT_FEED_FILES)
            }
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        file_names: FeedFiles = DEFAULT_FEED_FILES,
    ) -> "Sources":
        """Read the snapshot from a folder containing each source in its native format."""
        paths = file_names.under(folder)
        weather_schema = schemas.OBSERVATIONS
        return cls(
            files.scan_parquet(spark, paths.retail_transactions, schemas.RETAIL.names),
            files.scan_csv_headerless(
                spark, paths.weather_observations, weather_schema.names, weather_schema
            ),
            files.scan_lines(spark, paths.station_lines),
            scan_gazetteer(spark, paths.city_gazetteer),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the sources."""
        return self.retail_transactions.sparkSession

    @property
    def stations(self) -> DataFrame:
        """The station list, parsed from fixed-width lines into columns."""
        return files.parse_fixed_width(self.station_lines, schemas.STATION_FIELDS)

    def to_files(self, folder: str) -> None:
        """Write each source to ``folder`` in its native format, overwriting existing data."""
        paths = DEFAULT_FEED_FILES.under(folder)
        observations = self.weather_observations
        writes = [
            lambda: sink_parquet(self.retail_transactions, paths.retail_transactions),
            lambda: files.write_csv(
                observations, paths.weather_observations, gzip=True
            ),
            lambda: files.write_lines(self.station_lines, paths.station_lines),
            lambda: files.write_csv(
                self.city_gazetteer, paths.city_gazetteer, header=True
            ),
        ]
        run_concurrently(self.spark, writes)
