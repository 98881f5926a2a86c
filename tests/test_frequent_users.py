"""Statistics of very active users reach their rows without bringing the rows together."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlytics.operators.normalize import with_key_stats


def test_rows_of_a_frequent_user_are_spread(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") < 3000, 1).when(F.col("id") < 3990, F.col("id")).alias("user_id"),
                                    (F.col("id") % 5).alias("score"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = with_key_stats(rows, "user_id", F.avg("score").alias("mean"), frequent=1000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 3990
    assert all(r["mean"] == (2.0 if r["user_id"] == 1 else r["score"]) for r in found)
    tasks = [r["task"] for r in found if r["user_id"] == 1]
    assert max(tasks.count(t) for t in set(tasks)) < 600
