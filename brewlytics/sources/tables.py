"""Readers for the warehouse tables stored as Parquet, one dataset per table.

Every reader takes the folder holding the tables as an argument.  Column
selection and filters written after ``read_table`` reach the Parquet scan
(Catalyst pushes them down), so callers never need to prune by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "reviews", "beers", "breweries", "reviewers", "styles", "distributions",
    "stop_words", "lemma_map", "crawl_pages", "review_lines", "score_requests",
)

# Lookup tables of a fixed size whatever the size of the data set: they may
# be broadcast without a size check.
FIXED_SIZE_TABLES = ("styles", "distributions", "stop_words", "lemma_map")

REVIEW_COLUMNS = (
    "review_id", "beer_id", "score", "aroma", "appearance", "taste", "palate",
    "overall", "user_id", "review_location", "review_date", "review_content",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Warehouse:
    """Lazy access to the tables of one folder: ``Warehouse(spark, d).reviews``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
