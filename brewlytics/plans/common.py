"""Inputs shared by the named jobs: clean reviews and the reproducible split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.functions.hashing import md5_bucket_sql
from brewlytics.operators.clean import ALS_MIN_REVIEWS, clean_reviews, min_activity
from brewlytics.operators.split import train_test_split
from brewlytics.sources.tables import Warehouse


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews of all users."""
    return clean_reviews(Warehouse(spark, data_dir).reviews)


def active_split(spark: SparkSession, data_dir: str,
                 min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    """Clean reviews of users with at least ``min_reviews`` of them, with ``is_train``."""
    return train_test_split(min_activity(clean(spark, data_dir), min_reviews))


def training_rows(spark: SparkSession, data_dir: str,
                  min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    return active_split(spark, data_dir, min_reviews).filter(F.col("is_train"))


def test_rows(spark: SparkSession, data_dir: str,
              min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    return active_split(spark, data_dir, min_reviews).filter(~F.col("is_train"))


# Reference SQL (DuckDB) for the shared inputs, used as building blocks of the
# reference queries of each job.
CLEAN_SQL = """
clean AS (
  SELECT * FROM (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id)
  WHERE score IS NOT NULL AND review_content <> ''
)"""

ACTIVE_SQL = CLEAN_SQL + """,
active AS (
  SELECT * FROM clean
  WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 12)
)"""

SPLIT_SQL = ACTIVE_SQL + f""",
split AS (
  SELECT *, {md5_bucket_sql('split', 42, 'user_id', 'beer_id')} % 100 < 80 AS is_train
  FROM active
)"""
