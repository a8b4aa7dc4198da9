"""Load the input tables of the jobs from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so Catalyst prunes
columns and pushes filters into the Parquet scan of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTIFICATIONS = "test_notifications"
REGISTRY = "municipality_registry"
POPULATION = "population_estimates"
STATE_DAILY = "state_daily_cases"
CITY_DAILY = "city_daily_cases"
PLACE_DAILY = "place_daily_cases"
SEVERE = "severe_cases"
FACILITIES = "health_facilities"
LEGAL_NATURES = "legal_natures"
STATE_SHAPES = "state_shapes"

ALL_TABLES = [
    NOTIFICATIONS,
    REGISTRY,
    POPULATION,
    STATE_DAILY,
    CITY_DAILY,
    PLACE_DAILY,
    SEVERE,
    FACILITIES,
    LEGAL_NATURES,
    STATE_SHAPES,
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a lazy DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
