"""Per-user centring and z-scores.

Statistics are computed by a grouped aggregate (partial aggregation on the map
side) and joined back on the user, rather than by a window over each user's
rows: the aggregate is one row per user, so adaptive execution can broadcast it.
Where it is too large for that, the rows of very active users still spread over
all tasks, since those users' statistics are few and sent to each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

#: Rows from which a key counts as frequent.
FREQUENT = 10_000


def with_key_stats(df: DataFrame, key: str, *aggs: Column, frequent: int = FREQUENT) -> DataFrame:
    """Add aggregates over each key's rows to the rows; rows without a key are dropped."""
    stats = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.struct(*aggs).alias("_stats"))
    often = stats.filter(F.col("_n") >= frequent).select(F.col("_key").alias("_often"), F.col("_stats").alias("_early"))
    # rows of frequent keys have their statistics before the second join, and a place that matches nothing there
    plain = [f.name for f in df.schema if not isinstance(f.dataType, (ArrayType, MapType, StructType))]
    place = F.when(F.col("_often").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*plain), F.lit(1 << 20))).cast("long")
    rows = (df.filter(F.col(key).isNotNull()).join(F.broadcast(often), F.col(key) == F.col("_often"), "left")
            .withColumn("_place", place))
    stats = stats.withColumn("_first", F.least("_n", F.lit(0)).cast("long"))
    return (rows.join(stats, (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_first")), "left")
            .withColumn("_stats", F.coalesce("_early", "_stats"))
            .select(key, *[c for c in df.columns if c != key], "_stats.*"))


def center_by_key(df: DataFrame, key: str = "user_id", value: str = "score",
                  out: str = "centered") -> DataFrame:
    """value minus the mean of the key's values."""
    return (with_key_stats(df, key, F.avg(value).alias("_mean"))
            .withColumn(out, F.col(value) - F.col("_mean")).drop("_mean"))


def zscore_by_key(df: DataFrame, key: str = "user_id", value: str = "score",
                  out: str = "z", scale: float = 1.0) -> DataFrame:
    """(value - mean) / population deviation within the key, times ``scale``.

    A key whose values are all equal gets 0; NULL values are skipped in the
    statistics and stay NULL.
    """
    stats = (F.avg(value).alias("_m"), F.stddev_pop(value).alias("_sd"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    z = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(
        (F.col("_lo") == F.col("_hi")) | (F.col("_sd") == 0), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_m")) / F.col("_sd"))
    return (with_key_stats(df, key, *stats)
            .withColumn(out, z * F.lit(scale)).drop("_m", "_sd", "_lo", "_hi"))


def zscores(df: DataFrame, key: str = "user_id", values: tuple[str, ...] = ("score", "overall"),
            outs: tuple[str, ...] = ("z", "z_overall"), scale: float = 1.0) -> DataFrame:
    """Several z-score columns from one aggregate and one join."""
    aggs = []
    for v in values:
        aggs += [F.avg(v).alias(f"_m_{v}"), F.stddev_pop(v).alias(f"_sd_{v}"),
                 F.min(v).alias(f"_lo_{v}"), F.max(v).alias(f"_hi_{v}")]
    out = with_key_stats(df, key, *aggs)
    for v, o in zip(values, outs):
        m, sd, lo, hi = (F.col(f"_{p}_{v}") for p in ("m", "sd", "lo", "hi"))
        z = (F.when(F.col(v).isNull(), F.lit(None).cast("double"))
             .when((lo == hi) | (sd == 0), F.lit(0.0))
             .otherwise((F.col(v) - m) / sd))
        out = out.withColumn(o, z * F.lit(scale)).drop(f"_m_{v}", f"_sd_{v}", f"_lo_{v}", f"_hi_{v}")
    return out
