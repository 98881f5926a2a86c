"""User profile jobs: favourite styles and breweries, published for lookups.

``publish_top_styles`` is the flagship: clean reviews -> known beers -> active
users -> per (user, style) mean and share -> top five per user -> a published
table.  Every step is a DataFrame operator; the only window runs over the
per-(user, style) aggregate, never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators.clean import ALS_MIN_REVIEWS, clean_reviews, with_known_beers
from brewlytics.operators.profiles import (category_profile, profile_with_fallback as fallback_profile,
                                           top_categories, user_category_profile as cat_profile)
from brewlytics.plans.common import CLEAN_SQL, SPLIT_SQL, active_split
from brewlytics.session import run_folder
from brewlytics.sources.sinks import publish, read_published
from brewlytics.sources.tables import Warehouse


def clean_with_beers(w: Warehouse) -> DataFrame:
    return with_known_beers(clean_reviews(w.reviews), w.beers)


def top_styles(w: Warehouse, n: int = 5, min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    """Top styles of active users: the activity filter is applied to the
    per-(user, style) aggregate, so the reviews are shuffled once."""
    prof = category_profile(clean_with_beers(w), "style_id", min_user_rows=min_reviews)
    return top_categories(prof, w.styles, "style_id", "style_name", n)


def top_producers(w: Warehouse, n: int = 5, min_reviews: int = ALS_MIN_REVIEWS) -> DataFrame:
    prof = category_profile(clean_with_beers(w), "brewery_id", min_user_rows=min_reviews)
    return top_categories(prof, w.breweries, "brewery_id", "brewery_name", n)


def publish_top_styles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each active user's five favourite styles, published as a versioned table."""
    table_dir = table_dir or run_folder(spark, "top_styles")
    publish(top_styles(Warehouse(spark, data_dir)), table_dir)
    return read_published(spark, table_dir)


def publish_top_producers(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each active user's five favourite breweries, published as a versioned table."""
    table_dir = table_dir or run_folder(spark, "top_producers")
    publish(top_producers(Warehouse(spark, data_dir)), table_dir)
    return read_published(spark, table_dir)


def user_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and style, and per user and brewery: mean score and share."""
    return cat_profile(clean_with_beers(Warehouse(spark, data_dir)))


def profile_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For held-out (user, style) pairs: training mean and share with fallbacks."""
    w = Warehouse(spark, data_dir)
    split = with_known_beers(active_split(spark, data_dir), w.beers, ("style_id",))
    train = split.filter(F.col("is_train"))
    test = split.filter(~F.col("is_train")).join(train.select("user_id").distinct(), "user_id",
                                                 "left_semi")
    requests = test.select("user_id", "style_id").distinct()
    return fallback_profile(train, requests, "style_id")


def lookup_top_styles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Published top styles of every user named in service requests.

    Reads the table in ``table_dir``; without one, a table is published first."""
    published = read_published(spark, table_dir) if table_dir else publish_top_styles(spark, data_dir)
    users = Warehouse(spark, data_dir).score_requests.select("user_id").distinct()
    return (published.join(users, "user_id", "left_semi")
            .select("user_id", "rank", "style_name", "avg_score"))


def lookup_top_producers(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Published top breweries of every user named in service requests.

    Reads the table in ``table_dir``; without one, a table is published first."""
    published = read_published(spark, table_dir) if table_dir else publish_top_producers(spark, data_dir)
    users = Warehouse(spark, data_dir).score_requests.select("user_id").distinct()
    return (published.join(users, "user_id", "left_semi")
            .select("user_id", "rank", "brewery_name", "avg_score"))


def lookup_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names for the user ids of service requests; unknown ids give no row."""
    w = Warehouse(spark, data_dir)
    ids = w.score_requests.select("user_id").distinct()
    return w.reviewers.select("user_id", "user_name").join(ids, "user_id", "left_semi")


def lookup_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beer rows with brewery and style names for the beer ids of service requests."""
    w = Warehouse(spark, data_dir)
    ids = w.score_requests.filter(F.col("beer_id").isNotNull()).select("beer_id").distinct()
    return (w.beers.join(ids, "beer_id", "left_semi")
            .join(w.breweries.select("brewery_id", "brewery_name"), "brewery_id", "left")
            .join(w.styles, "style_id", "left")
            .select("beer_id", "beer_name", "brewery_name", "style_name", "abv", "ratings_count"))


def list_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` users and beers by id, for browsing."""
    w = Warehouse(spark, data_dir)
    users = (w.reviewers.orderBy("user_id").limit(n)
             .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                     F.col("user_name").alias("name")))
    beers = (w.beers.orderBy("beer_id").limit(n)
             .select(F.lit("beer").alias("kind"), F.col("beer_id").alias("id"),
                     F.col("beer_name").alias("name")))
    return users.unionByName(beers)


_CLEAN_BEERS_SQL = CLEAN_SQL + """,
cb AS (SELECT c.*, b.style_id, b.brewery_id FROM clean c JOIN beers b USING (beer_id)),
act AS (SELECT * FROM cb WHERE user_id IN
        (SELECT user_id FROM cb GROUP BY user_id HAVING count(*) >= 12)),
tot AS (SELECT user_id, count(*) AS n_user FROM act GROUP BY user_id)"""

TOP_STYLES_SQL = "WITH " + _CLEAN_BEERS_SQL + """,
prof AS (
  SELECT a.user_id, a.style_id, sum(round(a.score * 10)) / (count(*) * 10.0) AS avg_score,
         count(*) / any_value(t.n_user) AS share
  FROM act a JOIN tot t USING (user_id) GROUP BY a.user_id, a.style_id),
ranked AS (
  SELECT p.user_id, p.style_id, s.style_name, p.avg_score, p.share,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.avg_score DESC, p.share DESC,
                            s.style_name NULLS LAST, p.style_id) AS rank
  FROM prof p LEFT JOIN styles s USING (style_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, style_id, style_name, avg_score, share
FROM ranked WHERE rank <= 5
"""

TOP_PRODUCERS_SQL = "WITH " + _CLEAN_BEERS_SQL + """,
prof AS (
  SELECT a.user_id, a.brewery_id, sum(round(a.score * 10)) / (count(*) * 10.0) AS avg_score,
         count(*) / any_value(t.n_user) AS share
  FROM act a JOIN tot t USING (user_id) GROUP BY a.user_id, a.brewery_id),
ranked AS (
  SELECT p.user_id, p.brewery_id, b.brewery_name, p.avg_score, p.share,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.avg_score DESC, p.share DESC,
                            b.brewery_name NULLS LAST, p.brewery_id) AS rank
  FROM prof p LEFT JOIN breweries b USING (brewery_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, brewery_id, brewery_name, avg_score, share
FROM ranked WHERE rank <= 5
"""

USER_CATEGORY_PROFILE_SQL = "WITH " + CLEAN_SQL + """,
cb AS (SELECT c.*, b.style_id, b.brewery_id FROM clean c JOIN beers b USING (beer_id)),
tot AS (SELECT user_id, count(*) AS n_user FROM cb GROUP BY user_id),
long AS (SELECT user_id, 'style' AS kind, style_id AS category_id, score FROM cb
         UNION ALL SELECT user_id, 'brewery', brewery_id, score FROM cb)
SELECT l.user_id, l.kind, l.category_id, count(*) AS n_reviews, avg(l.score) AS avg_score,
       count(*) / any_value(t.n_user) AS share
FROM long l JOIN tot t USING (user_id) GROUP BY l.user_id, l.kind, l.category_id
"""

PROFILE_WITH_FALLBACK_SQL = "WITH " + SPLIT_SQL + """,
sb AS (SELECT s.*, b.style_id FROM split s JOIN beers b USING (beer_id)),
tr AS (SELECT * FROM sb WHERE is_train),
te AS (SELECT DISTINCT user_id, style_id FROM sb
       WHERE NOT is_train AND user_id IN (SELECT user_id FROM tr)),
ut AS (SELECT user_id, count(*) AS n FROM tr GROUP BY user_id),
us AS (SELECT user_id, style_id, avg(score) AS user_avg, count(*) AS n_us FROM tr
       GROUP BY user_id, style_id),
st AS (SELECT style_id, avg(score) AS style_avg FROM tr GROUP BY style_id)
SELECT te.user_id, te.style_id, us.user_avg, st.style_avg,
       coalesce(us.user_avg, st.style_avg, 0.0) AS avg_score,
       coalesce(us.n_us / ut.n, 0.0) AS share
FROM te JOIN ut USING (user_id)
LEFT JOIN us ON us.user_id = te.user_id AND us.style_id = te.style_id
LEFT JOIN st ON st.style_id = te.style_id
"""

LOOKUP_TOP_STYLES_SQL = "WITH t AS (" + TOP_STYLES_SQL + """)
SELECT user_id, rank, style_name, avg_score FROM t
WHERE user_id IN (SELECT user_id FROM score_requests)
"""

LOOKUP_TOP_PRODUCERS_SQL = "WITH t AS (" + TOP_PRODUCERS_SQL + """)
SELECT user_id, rank, brewery_name, avg_score FROM t
WHERE user_id IN (SELECT user_id FROM score_requests)
"""

LOOKUP_USER_NAMES_SQL = """
SELECT user_id, user_name FROM reviewers
WHERE user_id IN (SELECT user_id FROM score_requests)
"""

LOOKUP_BEERS_SQL = """
SELECT b.beer_id, b.beer_name, br.brewery_name, s.style_name, b.abv, b.ratings_count
FROM beers b LEFT JOIN breweries br USING (brewery_id) LEFT JOIN styles s USING (style_id)
WHERE b.beer_id IN (SELECT beer_id FROM score_requests WHERE beer_id IS NOT NULL)
"""

LIST_ROWS_SQL = """
(SELECT 'user' AS kind, user_id AS id, user_name AS name FROM reviewers ORDER BY user_id LIMIT 10)
UNION ALL
(SELECT 'beer', beer_id, beer_name FROM beers ORDER BY beer_id LIMIT 10)
"""
