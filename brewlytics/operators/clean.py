"""Cleaning the review fact table and selecting active users.

A *clean* review set keeps each review once (rows equal in ``review_id`` are
copies), drops rows without a score and rows whose body is exactly ``''``
(blank-only bodies stay).  Activity filters keep users with at least ``n``
clean reviews; the per-user count is a partial (map-side) aggregate, so one
very active user costs no more than many small ones there.  Adaptive execution
broadcasts the counts if they are small; if not, all rows of one user meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALS_MIN_REVIEWS = 12
NAIVE_BAYES_MIN_REVIEWS = 40


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """Each review_id once."""
    return reviews.dropDuplicates(["review_id"])


def drop_blank_reviews(reviews: DataFrame, text_col: str = "review_content") -> DataFrame:
    """Drop rows whose body is exactly ''; whitespace-only bodies stay."""
    return reviews.filter(F.col(text_col) != "")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews with a score and a non-empty body.

    Rows equal in review_id are copies, so filtering before de-duplication
    gives the same rows; it also means the body need not travel through the
    de-duplicating shuffle unless a later step uses it."""
    return unique_reviews(drop_blank_reviews(reviews.filter(F.col("score").isNotNull())))


def with_known_beers(reviews: DataFrame, beers: DataFrame,
                     beer_cols: tuple[str, ...] = ("style_id", "brewery_id")) -> DataFrame:
    """Inner join to the beer dimension, adding the given beer columns."""
    return reviews.join(beers.select("beer_id", *beer_cols), "beer_id", "inner")


def user_counts(reviews: DataFrame, user_col: str = "user_id") -> DataFrame:
    return reviews.groupBy(user_col).agg(F.count(F.lit(1)).alias("n_user_reviews"))


def min_activity(reviews: DataFrame, min_reviews: int, user_col: str = "user_id") -> DataFrame:
    """Keep the rows of users with at least ``min_reviews`` rows."""
    active = user_counts(reviews, user_col).filter(F.col("n_user_reviews") >= min_reviews)
    return reviews.join(active.select(user_col), user_col, "left_semi")


def active_clean_reviews(reviews: DataFrame, min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    """Clean reviews of users with at least ``min_reviews`` of them."""
    return min_activity(clean_reviews(reviews), min_reviews)
