"""Helpers for reading input tables and writing results."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headwater.sources.schemas import SCHEMAS


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the declared schema of the input table ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read a catalog table or view with the schema of ``table``; missing columns are null."""
    return spark.table(name).to(empty_frame(spark, SCHEMAS[table]).schema)


def create_start_tables(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Create a ``start_tables`` DataFrame from a list of table names."""
    return spark.createDataFrame(
        [(name,) for name in table_names], SCHEMAS["start_tables"]
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``path`` must not exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """A folder that holds each input table as ``<name>.parquet``, a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), table)
