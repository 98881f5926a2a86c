"""Split jobs and per-user normalisation of scores.

The split is a pure function of (user, beer): no sampling state, no collect
of keys to the driver, and identical on every rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.functions.hashing import md5_bucket_sql
from brewlytics.operators import normalize, ranking
from brewlytics.operators import split as S
from brewlytics.plans.common import ACTIVE_SQL, SPLIT_SQL, active_split, clean, test_rows, training_rows
from brewlytics.operators.clean import min_activity


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the clean reviews of active users."""
    return active_split(spark, data_dir).select("review_id", "user_id", "beer_id", "score", "is_train")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80 / 10 / 10 split into training, test and validation rows."""
    rows = min_activity(clean(spark, data_dir), 12)
    return S.three_way_split(rows).select("review_id", "user_id", "beer_id", "subset")


def cap_per_key(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A menu of at most ``n`` held-out reviews per user."""
    return S.cap_per_key(test_rows(spark, data_dir), n).select(
        "review_id", "user_id", "beer_id", "score")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and training fraction, per user and overall."""
    return S.split_report(active_split(spark, data_dir))


def center_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training scores minus the user's mean training score."""
    return normalize.center_by_key(training_rows(spark, data_dir)).select(
        "review_id", "user_id", "centered")


def zscore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.zscores(training_rows(spark, data_dir)).select(
        "review_id", "user_id", "z", "z_overall")


def zscore_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user z-scores of the training score and overall sub-score."""
    return zscore_table(spark, data_dir)


def scaled_zscore_by_key(spark: SparkSession, data_dir: str, scale: float = 2.5) -> DataFrame:
    """Per-user score z-scores scaled to a five-point spread."""
    return normalize.zscore_by_key(training_rows(spark, data_dir), scale=scale, out="scaled").select(
        "review_id", "user_id", "scaled")


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each held-out score within its user, ties sharing their mean rank."""
    rows = test_rows(spark, data_dir).select("review_id", "user_id", "score")
    return ranking.average_rank(rows, "user_id", "score").select("review_id", "user_id", "score", "rank")


TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_SQL + """
SELECT review_id, user_id, beer_id, score, is_train FROM split
"""

THREE_WAY_SPLIT_SQL = "WITH " + ACTIVE_SQL + f"""
SELECT review_id, user_id, beer_id,
       CASE WHEN h < 80 THEN 'train' WHEN h < 90 THEN 'test' ELSE 'validation' END AS subset
FROM (SELECT *, {md5_bucket_sql('split', 42, 'user_id', 'beer_id')} % 100 AS h FROM active)
"""

CAP_PER_KEY_SQL = "WITH " + SPLIT_SQL + f"""
SELECT review_id, user_id, beer_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY {md5_bucket_sql('cap', 42, 'user_id', 'beer_id')}, review_id) AS pos
  FROM split WHERE NOT is_train)
WHERE pos <= 10
"""

SPLIT_REPORT_SQL = "WITH " + SPLIT_SQL + """
SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE is_train) AS n_train,
       count(*) FILTER (WHERE NOT is_train) AS n_test,
       count(*) FILTER (WHERE is_train) / count(*) AS train_fraction
FROM split GROUP BY ROLLUP (user_id)
"""

CENTER_BY_KEY_SQL = "WITH " + SPLIT_SQL + """
SELECT review_id, user_id, score - avg(score) OVER (PARTITION BY user_id) AS centered
FROM split WHERE is_train
"""

_Z_SQL = "WITH " + SPLIT_SQL + """,
tr AS (SELECT * FROM split WHERE is_train),
st AS (SELECT user_id, avg(score) AS m, stddev_pop(score) AS sd, min(score) AS lo, max(score) AS hi,
              avg(overall) AS mo, stddev_pop(overall) AS sdo, min(overall) AS loo,
              max(overall) AS hio
       FROM tr GROUP BY user_id),
z AS (
  SELECT review_id, user_id,
         CASE WHEN lo = hi OR sd = 0 THEN 0.0 ELSE (score - m) / sd END AS z,
         CASE WHEN overall IS NULL THEN NULL WHEN loo = hio OR sdo = 0 THEN 0.0
              ELSE (overall - mo) / sdo END AS z_overall
  FROM tr JOIN st USING (user_id))
"""

ZSCORE_BY_KEY_SQL = _Z_SQL + "SELECT review_id, user_id, z, z_overall FROM z"

SCALED_ZSCORE_BY_KEY_SQL = _Z_SQL + "SELECT review_id, user_id, 2.5 * z AS scaled FROM z"

AVERAGE_RANK_SQL = "WITH " + SPLIT_SQL + """
SELECT review_id, user_id, score,
       (rank() OVER w) + (count(*) OVER (PARTITION BY user_id, score) - 1) / 2.0 AS rank
FROM split WHERE NOT is_train
WINDOW w AS (PARTITION BY user_id ORDER BY score)
"""

HISTOGRAM_AUTO_SQL = _Z_SQL + """,
zz AS (SELECT z AS v FROM z WHERE z IS NOT NULL),
mm AS (SELECT coalesce(min(v), 0.0) AS lo, coalesce(max(v), 0.0) AS hi FROM zz),
b AS (SELECT CASE WHEN hi = lo THEN 1 WHEN v = hi THEN 50
                  ELSE CAST(floor((v - lo) / ((hi - lo) / 50)) + 1 AS INTEGER) END AS bin FROM zz, mm),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS bin_lo, lo + g.bin * ((hi - lo) / 50) AS bin_hi,
       count(b.bin) AS n
FROM g CROSS JOIN mm LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, lo, hi
"""
