"""Loading the input tables of a dataset folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a dataset folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The scanned reading rows, pruned to ``columns``."""
    df = load(spark, tables_dir, "observations")
    return df.select(*columns) if columns else df


def observer_readings(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The reading rows of stations where an observer sets the weather code."""
    return load(spark, tables_dir, "observer_readings").select(*columns)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feed_files")


def geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "geocode_responses")


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "gazetteer")


def weather_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "weather_codes")


def compass_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "compass_points")


def region_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "region_countries")
