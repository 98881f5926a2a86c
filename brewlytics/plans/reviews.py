"""Descriptive statistics of the review set and the per-style summary.

All of these are single aggregates over the fact table (map-side partial
aggregation, one shuffle of per-group partial states).  Where a job needs a
global scalar first (histogram range, regression fit) only that scalar - never
rows - comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.operators.clean import clean_reviews, min_activity, unique_reviews
from brewlytics.operators import split as S
from brewlytics.operators.profiles import exact_mean
from brewlytics.plans.common import ACTIVE_SQL, CLEAN_SQL, clean
from brewlytics.plans.splits import zscore_table
from brewlytics.session import run_folder
from brewlytics.sources.sinks import read_csv, write_csv
from brewlytics.sources.tables import Warehouse

SCORE_METRICS = ("score", "aroma", "appearance", "taste", "palate", "overall")

# Fixed histogram layout per metric: (number of bins, low edge, high edge).
FIXED_BINS = {
    "score": (49, 0.0, 5.0),
    "aroma": (10, 0.0, 10.0),
    "appearance": (5, -1.0, 6.0),
    "taste": (10, 0.0, 10.0),
    "palate": (5, -1.0, 6.0),
    "overall": (20, 0.0, 20.0),
}

ACTIVITY_TIERS = (("under_12", 0, 11), ("12_to_39", 12, 39), ("40_plus", 40, None))


def _active_clean(spark, data_dir):
    return min_activity(clean(spark, data_dir), 12)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, beers and rows of the clean reviews of active users."""
    return _active_clean(spark, data_dir).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("beer_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"))


def _long_metrics(rows: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in SCORE_METRICS)
    return rows.selectExpr(f"stack({len(SCORE_METRICS)}, {stack}) AS (metric, value)")


def score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the score and each sub-score."""
    return (_long_metrics(_active_clean(spark, data_dir)).groupBy("metric")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_pop("value").alias("sd")))


def _bin_grid(spark: SparkSession, layout: dict[str, tuple[int, float, float]]) -> DataFrame:
    rows = [(m, b, lo, hi, n) for m, (n, lo, hi) in layout.items() for b in range(1, n + 1)]
    grid = spark.createDataFrame(rows, "metric string, bin int, lo double, hi double, bins int")
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.select("metric", "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                       (F.col("lo") + F.col("bin") * w).alias("bin_hi"))


def _bin_of(value, lo, hi, bins):
    width = (hi - lo) / bins
    return F.when(value == hi, F.lit(bins)).otherwise(F.floor((value - lo) / width) + 1).cast("int")


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each score column in fixed equal-width bins, empty bins included."""
    long = _long_metrics(_active_clean(spark, data_dir))
    lo = F.col("_lo")
    layout = spark.createDataFrame([(m, n, a, b) for m, (n, a, b) in FIXED_BINS.items()],
                                   "metric string, _bins int, _lo double, _hi double")
    binned = (long.join(F.broadcast(layout), "metric")
              .filter(F.col("value").between(lo, F.col("_hi")))
              .select("metric", _bin_of(F.col("value"), lo, F.col("_hi"), F.col("_bins")).alias("bin"))
              .groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("n")))
    return (_bin_grid(spark, FIXED_BINS).join(binned, ["metric", "bin"], "left")
            .select("metric", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).alias("n")))


def histogram_auto(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins from the minimum to the maximum per-user z-score."""
    z = zscore_table(spark, data_dir).select(F.col("z").alias("value")).filter(
        F.col("value").isNotNull())
    lo, hi = z.agg(F.min("value"), F.max("value")).first()
    if lo is None:
        lo = hi = 0.0
    width = (hi - lo) / bins
    if width == 0:
        binned = z.select(F.lit(1).alias("bin"))
    else:
        binned = z.select(F.greatest(F.lit(1), F.least(
            F.lit(bins), F.floor((F.col("value") - lo) / width) + 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct styles, breweries and beers occurring in the clean reviews."""
    w = Warehouse(spark, data_dir)
    rows = clean_reviews(w.reviews).select("beer_id").join(
        w.beers.select("beer_id", "beer_name", "style_id", "brewery_id"), "beer_id").distinct()
    styles = (rows.select("style_id").distinct().join(w.styles, "style_id", "left")
              .select(F.lit("style").alias("kind"), F.col("style_id").alias("id"),
                      F.col("style_name").alias("name")))
    breweries = (rows.select("brewery_id").distinct()
                 .join(w.breweries.select("brewery_id", "brewery_name"), "brewery_id", "left")
                 .select(F.lit("brewery").alias("kind"), F.col("brewery_id").alias("id"),
                         F.col("brewery_name").alias("name")))
    beers = rows.select(F.lit("beer").alias("kind"), F.col("beer_id").alias("id"),
                        F.col("beer_name").alias("name")).distinct()
    return styles.unionByName(breweries).unionByName(beers)


def item_rating_counts_df(reviews: DataFrame) -> DataFrame:
    return clean_reviews(reviews).groupBy("beer_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings per beer."""
    return item_rating_counts_df(Warehouse(spark, data_dir).reviews)


def reviewer_activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and reviews per activity tier, and the largest user's share of the tier."""
    per_user = clean(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    tier = F.when(F.col("n") < 12, "under_12").when(F.col("n") < 40, "12_to_39").otherwise("40_plus")
    agg = (per_user.groupBy(tier.alias("tier"))
           .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_reviews"),
                F.max("n").alias("_top")))
    tiers = spark.createDataFrame([(t,) for t, _, _ in ACTIVITY_TIERS], "tier string")
    return (tiers.join(agg, "tier", "left")
            .select("tier", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
                    F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                    F.coalesce(F.col("_top") / F.col("n_reviews"), F.lit(0.0)).alias("top_share")))


def filter_location(spark: SparkSession, data_dir: str, needle: str = "ka") -> DataFrame:
    """Reviews whose lower-cased location contains ``needle`` (the needle is not lowered)."""
    rows = unique_reviews(Warehouse(spark, data_dir).reviews)
    return (rows.filter(F.lower(F.col("review_location")).contains(needle))
            .select("review_id", "user_id", "review_location"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 1) -> DataFrame:
    """A fixed-size seeded sample of clean review rows."""
    return S.sample_rows(clean(spark, data_dir), n, seed).select(
        "review_id", "user_id", "beer_id", "score", "review_content")


def _clean_styles(w: Warehouse) -> DataFrame:
    return clean_reviews(w.reviews).join(w.beers.select("beer_id", "style_id"), "beer_id")


def approx_reviewers_per_style(spark: SparkSession, data_dir: str, log_entries: int = 14) -> DataFrame:
    """Distinct reviewers per style from a theta sketch: exact up to 2 ** ``log_entries`` reviewers, else within about 1%."""
    sketch = F.theta_sketch_agg("user_id", log_entries)
    return (_clean_styles(Warehouse(spark, data_dir)).groupBy("style_id")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("n_users_approx")))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the score per style (rank error 1/accuracy)."""
    rows = _clean_styles(Warehouse(spark, data_dir))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (rows.groupBy("style_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("style_id", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def style_summary(w: Warehouse) -> DataFrame:
    rows = (unique_reviews(w.reviews).select("beer_id", "score", "overall")
            .join(w.beers.select("beer_id", "style_id", "abv"), "beer_id")
            .join(w.styles, "style_id"))
    return rows.groupBy("style_id", "style_name").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("mean_score"),
        F.avg("overall").alias("mean_overall"), F.avg("abv").alias("mean_abv"))


def style_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per style: reviews, mean score, mean overall and mean strength, written as one CSV."""
    out_dir = out_dir or run_folder(spark, "style_summary")
    summary = style_summary(Warehouse(spark, data_dir))
    # One row per style of the fixed style table: a single output file is small.
    write_csv(summary.coalesce(1), out_dir, header=True)
    schema = "style_id bigint, style_name string, n_reviews bigint, mean_score double, " \
             "mean_overall double, mean_abv double"
    return read_csv(spark, out_dir, schema, header=True)


def low_rated_styles(spark: SparkSession, data_dir: str, threshold: float = 2.7) -> DataFrame:
    """Styles whose mean review score is below ``threshold``."""
    return (style_summary(Warehouse(spark, data_dir))
            .filter(F.col("mean_score").isNotNull() & (F.col("mean_score") < threshold))
            .select("style_id", "style_name", "mean_score", "mean_abv"))


def abv_rating_regression(spark: SparkSession, data_dir: str, lo: int = 2, hi: int = 14) -> DataFrame:
    """Least-squares fit of style mean score on style mean strength, evaluated at 2..14."""
    points = style_summary(Warehouse(spark, data_dir)).filter(
        F.col("mean_score").isNotNull() & F.col("mean_abv").isNotNull())
    fit = points.agg(F.count(F.lit(1)).alias("n"), F.var_pop("mean_abv").alias("v"),
                     F.regr_slope("mean_score", "mean_abv").alias("slope"),
                     F.regr_intercept("mean_score", "mean_abv").alias("intercept")).first()
    ok = fit["n"] >= 2 and fit["v"] is not None and fit["v"] > 0
    slope = F.lit(fit["slope"] if ok else None).cast("double")
    intercept = F.lit(fit["intercept"] if ok else None).cast("double")
    xs = spark.range(lo, hi + 1).select(F.col("id").cast("double").alias("abv"))
    return xs.select("abv", (intercept + slope * F.col("abv")).alias("fitted"),
                     slope.alias("slope"), intercept.alias("intercept"))


DATASET_COUNTS_SQL = "WITH " + ACTIVE_SQL + """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT beer_id) AS n_items, count(*) AS n_rows
FROM active
"""

SCORE_MOMENTS_SQL = "WITH " + ACTIVE_SQL + """,
long AS (UNPIVOT (SELECT score, aroma, appearance, taste, palate, overall FROM active)
         ON score, aroma, appearance, taste, palate, overall INTO NAME metric VALUE value)
SELECT metric, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS sd
FROM long GROUP BY metric
"""

HISTOGRAM_FIXED_SQL = "WITH " + ACTIVE_SQL + """,
layout(metric, bins, lo, hi) AS (VALUES ('score', 49, 0.0, 5.0), ('aroma', 10, 0.0, 10.0),
  ('appearance', 5, -1.0, 6.0), ('taste', 10, 0.0, 10.0), ('palate', 5, -1.0, 6.0),
  ('overall', 20, 0.0, 20.0)),
long AS (UNPIVOT (SELECT score, aroma, appearance, taste, palate, overall FROM active)
         ON score, aroma, appearance, taste, palate, overall INTO NAME metric VALUE value),
binned AS (
  SELECT l.metric, CASE WHEN value = hi THEN bins
                        ELSE CAST(floor((value - lo) / ((hi - lo) / bins)) + 1 AS INTEGER) END AS bin
  FROM long l JOIN layout y USING (metric) WHERE value BETWEEN lo AND hi),
grid AS (SELECT metric, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / bins) AS bin_lo,
                lo + b * ((hi - lo) / bins) AS bin_hi
         FROM layout, range(1, 50) t(b) WHERE b <= bins)
SELECT g.metric, g.bin, g.bin_lo, g.bin_hi, count(b.bin) AS n
FROM grid g LEFT JOIN binned b ON b.metric = g.metric AND b.bin = g.bin
GROUP BY g.metric, g.bin, g.bin_lo, g.bin_hi
"""

DISTINCT_VALUES_SQL = "WITH " + CLEAN_SQL + """,
cb AS (SELECT DISTINCT b.beer_id, b.beer_name, b.style_id, b.brewery_id FROM clean c
       JOIN beers b USING (beer_id))
SELECT DISTINCT 'style' AS kind, cb.style_id AS id, s.style_name AS name
FROM cb LEFT JOIN styles s USING (style_id)
UNION ALL
SELECT DISTINCT 'brewery', cb.brewery_id, br.brewery_name FROM cb LEFT JOIN breweries br USING (brewery_id)
UNION ALL
SELECT DISTINCT 'beer', beer_id, beer_name FROM cb
"""

ITEM_RATING_COUNTS_SQL = "WITH " + CLEAN_SQL + """
SELECT beer_id, count(*) AS n_ratings FROM clean GROUP BY beer_id
"""

REVIEWER_ACTIVITY_TIERS_SQL = "WITH " + CLEAN_SQL + """,
pu AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id),
t AS (SELECT CASE WHEN n < 12 THEN 'under_12' WHEN n < 40 THEN '12_to_39' ELSE '40_plus' END AS tier,
             n FROM pu),
a AS (SELECT tier, count(*) AS n_users, sum(n) AS n_reviews, max(n) AS top FROM t GROUP BY tier),
tiers(tier) AS (VALUES ('under_12'), ('12_to_39'), ('40_plus'))
SELECT tier, coalesce(n_users, 0) AS n_users, CAST(coalesce(n_reviews, 0) AS BIGINT) AS n_reviews,
       coalesce(top / n_reviews, 0.0) AS top_share
FROM tiers LEFT JOIN a USING (tier)
"""

FILTER_LOCATION_SQL = """
SELECT review_id, user_id, review_location
FROM (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id)
WHERE contains(lower(review_location), 'ka')
"""

SAMPLE_ROWS_SQL = "WITH " + CLEAN_SQL + """
SELECT review_id, user_id, beer_id, score, review_content FROM clean
ORDER BY ('0x' || substr(md5('sample|1|' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT, review_id
LIMIT 5
"""

_STYLE_SUMMARY_SQL = """
ss AS (
  SELECT b.style_id, s.style_name, count(*) AS n_reviews, avg(r.score) AS mean_score,
         avg(r.overall) AS mean_overall, avg(b.abv) AS mean_abv
  FROM (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id) r
  JOIN beers b USING (beer_id) JOIN styles s ON s.style_id = b.style_id
  GROUP BY b.style_id, s.style_name)"""

STYLE_SUMMARY_REPORT_SQL = "WITH " + _STYLE_SUMMARY_SQL + " SELECT * FROM ss"

LOW_RATED_STYLES_SQL = "WITH " + _STYLE_SUMMARY_SQL + """
SELECT style_id, style_name, mean_score, mean_abv FROM ss WHERE mean_score < 2.7
"""

ABV_RATING_REGRESSION_SQL = "WITH " + _STYLE_SUMMARY_SQL + """,
fit AS (SELECT CASE WHEN count(*) >= 2 AND var_pop(mean_abv) > 0
                    THEN regr_slope(mean_score, mean_abv) END AS slope,
               CASE WHEN count(*) >= 2 AND var_pop(mean_abv) > 0
                    THEN regr_intercept(mean_score, mean_abv) END AS intercept
        FROM ss WHERE mean_score IS NOT NULL AND mean_abv IS NOT NULL)
SELECT CAST(x AS DOUBLE) AS abv, intercept + slope * x AS fitted, slope, intercept
FROM fit, range(2, 15) t(x)
"""



def brewery_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery: beers reviewed, clean reviews, reviewers, mean score and mean strength.

    The producer-level companion of the style summary: one grouped aggregate of
    the clean reviews joined to their beers, with the brewery name attached."""
    w = Warehouse(spark, data_dir)
    rows = (clean_reviews(w.reviews).select("beer_id", "user_id", "score")
            .join(w.beers.select("beer_id", "brewery_id", "abv"), "beer_id"))
    agg = rows.groupBy("brewery_id").agg(
        F.count_distinct("beer_id").alias("n_beers"), F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"), F.avg("score").alias("mean_score"),
        F.avg("abv").alias("mean_abv"))
    return (agg.join(w.breweries.select("brewery_id", "brewery_name"), "brewery_id", "left")
            .select("brewery_id", "brewery_name", "n_beers", "n_reviews", "n_users", "mean_score",
                    "mean_abv"))


BREWERY_SUMMARY_REPORT_SQL = "WITH " + CLEAN_SQL + """
SELECT b.brewery_id, br.brewery_name, count(DISTINCT c.beer_id) AS n_beers, count(*) AS n_reviews,
       count(DISTINCT c.user_id) AS n_users, avg(c.score) AS mean_score, avg(b.abv) AS mean_abv
FROM clean c JOIN beers b USING (beer_id) LEFT JOIN breweries br ON br.brewery_id = b.brewery_id
GROUP BY b.brewery_id, br.brewery_name
"""


def user_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review year: clean reviews, distinct reviewers and mean score (rows
    without a review date are left out), to follow the site's activity."""
    rows = clean(spark, data_dir).filter(F.col("review_date").isNotNull())
    return (rows.groupBy(F.year("review_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("score").alias("mean_score")))


USER_ACTIVITY_BY_YEAR_SQL = "WITH " + CLEAN_SQL + """
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_users, avg(score) AS mean_score
FROM clean WHERE review_date IS NOT NULL GROUP BY year(review_date)
"""


MIN_RATINGS = 5


def best_beers_by_style(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each style's best-rated beers among those with at least five clean reviews,
    to offer users whom the models do not know.  Means are exact, so ties are true ties."""
    w = Warehouse(spark, data_dir)
    rated = (clean_reviews(w.reviews).groupBy("beer_id")
             .agg(exact_mean().alias("avg_score"), F.count(F.lit(1)).alias("n_ratings"))
             .filter(F.col("n_ratings") >= MIN_RATINGS))
    best = Window.partitionBy("style_id").orderBy(F.desc("avg_score"), F.desc("n_ratings"), "beer_id")
    return (rated.join(w.beers.select("beer_id", "beer_name", "style_id"), "beer_id")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .join(w.styles.select("style_id", "style_name"), "style_id", "left")
            .select("style_id", "rank", "style_name", "beer_id", "beer_name", "avg_score", "n_ratings"))


BEST_BEERS_BY_STYLE_SQL = "WITH " + CLEAN_SQL + f""",
rated AS (SELECT beer_id, sum(CAST(round(score * 1000000) AS BIGINT)) / (count(*) * 1000000.0) AS avg_score,
                 count(*) AS n_ratings FROM clean GROUP BY beer_id HAVING count(*) >= {MIN_RATINGS}),
ranked AS (SELECT r.*, b.beer_name, b.style_id, CAST(row_number() OVER (
             PARTITION BY b.style_id ORDER BY avg_score DESC, n_ratings DESC, beer_id) AS INTEGER) AS rank
           FROM rated r JOIN beers b USING (beer_id))
SELECT r.style_id, rank, style_name, beer_id, beer_name, avg_score, n_ratings
FROM ranked r LEFT JOIN styles s ON s.style_id = r.style_id WHERE rank <= 10
"""
