"""Dense ids assigned in a global order without a single-task window.

The rows are range partitioned on the ordering key and sorted within each
partition; every partition's row count (one number per partition) gives its
offset, and a row number inside the partition completes the id.  Ties between
equal keys are impossible when the key is unique, which is the case for every
caller (distinct values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.session import materialize


def sorted_ids(df: DataFrame, order_cols: list[str], out: str = "id", start: int = 0,
               weight: str | None = None) -> DataFrame:
    """Add ``out``: ``start``, ``start + 1``, ... in ascending order of ``order_cols``
    (which must be unique across rows).  With a ``weight`` column each row takes that
    many ids, and ``out`` is its first."""
    size = F.col(weight) if weight else F.lit(1)
    ranged = materialize(df.repartitionByRange(*order_cols).withColumn("_p", F.spark_partition_id()))
    counts = sorted((r["_p"], r["n"]) for r in
                    ranged.groupBy("_p").agg(F.sum(size).alias("n")).collect())
    offsets, acc = [], start
    for p, c in counts:
        offsets += [F.lit(p), F.lit(acc)]
        acc += c
    starts = F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>")
    before = Window.partitionBy("_p").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(out, (F.element_at(starts, F.col("_p")) + F.coalesce(F.sum(size).over(before), F.lit(0)))
                              .cast("bigint")).drop("_p"))
