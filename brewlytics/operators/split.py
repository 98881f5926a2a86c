"""Reproducible splits, menus and samples.

Every choice is a seeded MD5 hash of the row's key (see ``functions.hashing``),
so a split is the same on any cluster, after any retry and in any engine.
Splitting by the (user, beer) pair puts repeated ratings of one pair on the
same side.  Per-user caps use ``row_number() <= n``, which Spark turns into a
partial group limit before the shuffle, so a very active user ships at most
``n`` rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.functions.hashing import md5_bucket

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def split_hash(user_col: str = "user_id", item_col: str = "beer_id",
               salt: str = "split", seed: int = SPLIT_SEED):
    return md5_bucket(salt, seed, user_col, item_col)


def train_test_split(reviews: DataFrame, train_percent: int = TRAIN_PERCENT,
                     seed: int = SPLIT_SEED, user_col: str = "user_id",
                     item_col: str = "beer_id") -> DataFrame:
    """Add ``is_train``: the row is training when hash mod 100 < train_percent."""
    h = split_hash(user_col, item_col, seed=seed)
    return reviews.withColumn("is_train", (h % 100) < train_percent)


def three_way_split(reviews: DataFrame, seed: int = SPLIT_SEED,
                    user_col: str = "user_id", item_col: str = "beer_id") -> DataFrame:
    """Add ``subset``: 'train' (buckets 0-79), 'test' (80-89), 'validation' (90-99)."""
    b = split_hash(user_col, item_col, seed=seed) % 100
    return reviews.withColumn(
        "subset", F.when(b < 80, "train").when(b < 90, "test").otherwise("validation"))


def cap_per_key(rows: DataFrame, n: int = 10, seed: int = SPLIT_SEED, key: str = "user_id",
                item_col: str = "beer_id", tie_col: str = "review_id",
                overflow: str = "cap") -> DataFrame:
    """At most ``n`` rows per key, those with the smallest seeded hash.

    ``overflow='drop'`` instead removes every row of keys holding more than
    ``n`` rows (the literal behaviour of an integer-division sampler).
    """
    g = md5_bucket("cap", seed, key, item_col)
    if overflow == "drop":
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") <= n)
        return rows.join(sizes.select(key), key, "left_semi")
    w = Window.partitionBy(key).orderBy(g, F.col(tie_col))
    return rows.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n).drop("_pos")


def sample_rows(rows: DataFrame, n: int = 5, seed: int = 1, key: str = "review_id") -> DataFrame:
    """A fixed-size sample: the ``n`` rows with the smallest seeded hash of the key.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    ``n`` rows per partition, never a full sort.
    """
    g = md5_bucket("sample", seed, key)
    return rows.withColumn("_g", g).orderBy("_g", key).limit(n).drop("_g")


def split_report(split: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Row, training and test counts per user plus one total row (user NULL)."""
    agg = (split.rollup(user_col)
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("is_train")).alias("n_train"),
                F.count_if(~F.col("is_train")).alias("n_test"),
                F.grouping_id().alias("_g")))
    return (agg.select(F.when(F.col("_g") == 0, F.col(user_col)).alias(user_col),
                       "n_rows", "n_train", "n_test",
                       (F.col("n_train") / F.col("n_rows")).alias("train_fraction")))
