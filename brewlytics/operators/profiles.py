"""User profiles over categories (style or brewery).

Means are taken over whole millionths of a point, so two categories with equal
means compare equal whatever the order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SCORE_UNITS = 1_000_000


def exact_mean(score_col: str = "score"):
    """Mean of the scores from a sum of whole millionths, the same in any order of rows."""
    units = F.sum(F.round(F.col(score_col) * SCORE_UNITS).cast("bigint"))
    return units / (F.count(score_col) * float(SCORE_UNITS))


def category_profile(reviews: DataFrame, category_col: str, user_col: str = "user_id",
                     score_col: str = "score", min_user_rows: int | None = None) -> DataFrame:
    """Per (user, category): ``n_reviews``, ``avg_score`` and ``share`` of the
    user's rows, optionally only for users with at least ``min_user_rows`` rows.

    The fact table is aggregated once per (user, category); the user totals
    are a window over that aggregate (one row per category of the user, so a
    very active user costs no more than the number of categories)."""
    per_cat = (reviews.groupBy(user_col, category_col)
               .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean(score_col).alias("avg_score")))
    out = per_cat.withColumn("_user_n", F.sum("n_reviews").over(Window.partitionBy(user_col)))
    if min_user_rows:
        out = out.filter(F.col("_user_n") >= min_user_rows)
    return out.withColumn("share", F.col("n_reviews") / F.col("_user_n")).drop("_user_n")


def user_category_profile(reviews_with_beers: DataFrame) -> DataFrame:
    """Style and brewery profiles in one long table keyed by (user, kind, category)."""
    style = category_profile(reviews_with_beers, "style_id").select(
        "user_id", F.lit("style").alias("kind"), F.col("style_id").alias("category_id"),
        "n_reviews", "avg_score", "share")
    brewery = category_profile(reviews_with_beers, "brewery_id").select(
        "user_id", F.lit("brewery").alias("kind"), F.col("brewery_id").alias("category_id"),
        "n_reviews", "avg_score", "share")
    return style.unionByName(brewery)


def top_categories(profile: DataFrame, names: DataFrame, category_col: str, name_col: str,
                   n: int = 5, user_col: str = "user_id") -> DataFrame:
    """The ``n`` best categories per user by mean then share (both descending),
    then name and id ascending; ``rank`` counts from 1.  The profile holds one
    row per (user, category), so the window never sees a user's raw reviews."""
    named = profile.join(names.select(category_col, name_col), category_col, "left")
    w = Window.partitionBy(user_col).orderBy(
        F.col("avg_score").desc(), F.col("share").desc(),
        F.col(name_col).asc_nulls_last(), F.col(category_col).asc())
    return (named.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(user_col, F.col("rank").cast("int"), category_col, name_col,
                    "avg_score", "share"))


def profile_with_fallback(train: DataFrame, requests: DataFrame, category_col: str,
                          user_col: str = "user_id") -> DataFrame:
    """For each requested (user, category): the user's training mean and share,
    falling back to the category's training mean, else 0."""
    user_prof = category_profile(train, category_col, user_col).select(
        user_col, category_col, F.col("avg_score").alias("user_avg"), F.col("share"))
    cat_mean = train.groupBy(category_col).agg(exact_mean().alias("style_avg"))
    return (requests.join(user_prof, [user_col, category_col], "left")
            .join(cat_mean, category_col, "left")
            .select(user_col, category_col, "user_avg", "style_avg",
                    F.coalesce("user_avg", "style_avg", F.lit(0.0)).alias("avg_score"),
                    F.coalesce("share", F.lit(0.0)).alias("share")))
