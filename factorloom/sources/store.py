"""Layout of a study's output directory, and access to each stage's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.catalog import Table
from factorloom.sources.csv_tables import scan_table_csv, write_table_csv
from factorloom.sources.scratch import create_app_temp_dir
from factorloom.sources.stored_table import LayeredTable

UNIVERSE_HEADER = "stock_codes"


class Store:
    """The tables under an output directory, which defaults to a temporary one deleted on application exit."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = out_dir or create_app_temp_dir(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, keys: Sequence[str] = ("ts_code",)) -> LayeredTable:
        """Return a table that supports upserts by key."""
        return LayeredTable(self.spark, self.path(name), keys)

    def landed(self, table: Table) -> LayeredTable:
        """Return the landing table for an extract, filtered to the study's universe and date range."""
        return self.table(f"landed/{table.name}")

    def monthly(self, table: Table) -> LayeredTable:
        """Return the monthly table for a landed extract, with one row per symbol and month."""
        return self.table(f"monthly/{table.name}")

    @property
    def factors(self) -> LayeredTable:
        """The factor table."""
        return self.table("factors")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a Parquet output and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet output."""
        return self.spark.read.parquet(self.path(name))

    def save_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a CSV output and read it back."""
        write_table_csv(df, self.path(name))
        return self.read_csv(name, dict(df.dtypes))

    def read_csv(self, name: str, types: Mapping[str, str]) -> DataFrame:
        """Read a CSV output with the given column types."""
        return scan_table_csv(self.spark, self.path(name), types)

    def save_universe(self, universe_df: DataFrame) -> None:
        """Overwrite the symbol universe used by downstream stages."""
        symbols_df = universe_df.selectExpr(f"ts_code AS {UNIVERSE_HEADER}")
        write_table_csv(symbols_df, self.path("universe"))

    def read_universe(self) -> DataFrame:
        """Read the saved symbol universe as a single ``ts_code`` column."""
        return self.read_csv("universe", {UNIVERSE_HEADER: "string"}).toDF("ts_code")
