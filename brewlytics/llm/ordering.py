"""Running totals over groups of any size, in a seeded order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task orders, about.
PART_ROWS = 1 << 15


def running_position(rows: DataFrame, group: str, key: str, weight: str | None = None, seed: int = 0) -> DataFrame:
    """Add ``position``: the sum of ``weight`` (null: 1 a row) over the rows before this one in its group.

    Rows are ordered by a seeded hash of ``key``, then by ``key`` and ``weight``.  Each
    group is cut into ranges of the hash, so a group that holds most rows is spread
    over many tasks; the number of ranges does not change the result.  ``group``
    must not be null; rows equal in all these columns are interchangeable."""
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / PART_ROWS)))
    weight = F.col(weight) if weight else F.lit(1)
    rows = (rows.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_weight", weight.cast("long"))
            .withColumn("_part", F.shiftright("_hash", 64 - bits) if bits else F.lit(0).cast("long")))
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(F.sum("_weight").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0))))
    within = (Window.partitionBy(group, "_part").orderBy("_hash", key, "_weight")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn("position", F.col("_start") + F.col("_within"))
            .drop("_hash", "_weight", "_part", "_group", "_in", "_total", "_start", "_within"))
