"""Connected components of an edge table, computed with joins and aggregates.

Alternates the two star operations: every node first links its larger
neighbours to its smallest one, then its smaller neighbours and itself to the
smallest.  The edges shrink to one star per component in a logarithmic number
of rounds.  A hub is a hot join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, F.col("u") == F.col("k"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least.withColumnRenamed("u", "k"), F.col("u") == F.col("k"))
             .filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component``: the smallest node that ``node`` reaches.

    Only nodes with an edge appear, the smallest of each component excepted: it
    is its own component.  Nodes are 64-bit integers; edges with a null end and
    loops are ignored, repeated edges count once."""
    edges = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
             .distinct())
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = materialize(_small_star(_large_star(edges)))
