"""Shards of near equal bytes, cut by a k-d tree over document metadata.

The tree splits the space of a few numeric dimensions at the weighted median of the
widest one, until a leaf holds a small part of a shard's bytes.  Medians come from
histograms that Spark sums over all rows, one job for each level.  The leaves then
fill the shards, the largest first.  All dimensions derive from the text, so equal
texts share a leaf and a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.llm.ordering import running_position
from brewlytics.session import materialize

SHARDS = 8
#: A leaf holds at most about this part of a shard.
LEAVES_PER_SHARD = 16
BINS = 256


class KdTree:
    """Axis-parallel splits; node i has the children ``child[i]`` (values up to the cut) and the next."""

    def __init__(self, low: np.ndarray, high: np.ndarray, weight: float):
        self.scale = np.where(high > low, high - low, 1.0)
        self.low, self.high, self.weight = [low], [high], [weight]
        self.dim, self.cut, self.child = [-1], [0.0], [-1]

    def widest(self, node: int) -> int:
        """The node's widest dimension for its scale; -1 if it is a single point."""
        width = (self.high[node] - self.low[node]) / self.scale
        return int(width.argmax()) if width.max() > 0 else -1

    def split(self, node: int, dim: int, bins: pd.DataFrame) -> None:
        """Cut between the bins whose border is nearest to half of the weight."""
        bins = bins.sort_values("bin")
        border = int((bins["weight"].cumsum()[:-1] - self.weight[node] / 2).abs().to_numpy().argmin()) + 1
        self.dim[node], self.child[node] = dim, len(self.dim)
        for side in (bins.iloc[:border], bins.iloc[border:]):
            self.low.append(np.array([side[f"low{d}"].min() for d in range(len(self.scale))]))
            self.high.append(np.array([side[f"high{d}"].max() for d in range(len(self.scale))]))
            self.weight.append(float(side["weight"].sum()))
            self.dim.append(-1)
            self.cut.append(0.0)
            self.child.append(-1)
        self.cut[node] = float(self.high[self.child[node]][dim])

    def locate(self, points: np.ndarray) -> np.ndarray:
        dim, cut, child = map(np.array, (self.dim, self.cut, self.child))
        at = np.zeros(len(points), int)
        while (inner := child[at] >= 0).any():
            rows, nodes = np.flatnonzero(inner), at[inner]
            at[rows] = child[nodes] + (points[rows, dim[nodes]] > cut[nodes])
        return at


def grow_tree(points: DataFrame, dims: list[str], weight: str, leaf_weight: float) -> KdTree:
    """Split until every leaf weighs at most ``leaf_weight`` or is a single point.

    The driver receives the sums of at most ``BINS`` bins for each node that splits."""
    ends = points.agg(F.sum(weight), *(f(d) for d in dims for f in (F.min, F.max))).first()
    tree = KdTree(np.array(ends[1::2], float), np.array(ends[2::2], float), float(ends[0]))
    level = [0]
    while level := [n for n in level if tree.weight[n] > leaf_weight and tree.widest(n) >= 0]:
        chosen = {n: tree.widest(n) for n in level}

        @F.pandas_udf("node int, bin int")
        def place(*columns: pd.Series) -> pd.DataFrame:
            at = np.stack([c.to_numpy(float) for c in columns], axis=1)
            node = tree.locate(at)
            dim = np.array([chosen.get(n, -1) for n in range(len(tree.dim))])[node]
            low, high = np.array(tree.low)[node, dim], np.array(tree.high)[node, dim]
            share = (at[np.arange(len(at)), dim] - low) / np.where(high > low, high - low, 1.0)
            return pd.DataFrame({"node": np.where(dim < 0, -1, node), "bin": np.minimum(share * BINS, BINS - 1).astype(int)})

        sums = (points.withColumn("at", place(*dims)).filter("at.node >= 0").groupBy("at.node", "at.bin")
                .agg(F.sum(weight).alias("weight"), *(f(d).alias(f"{name}{i}") for i, d in enumerate(dims)
                                                     for f, name in ((F.min, "low"), (F.max, "high")))).toPandas())
        first_new = len(tree.dim)
        for node, bins in sums.groupby("node"):
            tree.split(int(node), chosen[node], bins)
        level = list(range(first_new, len(tree.dim)))
    return tree


def fill_shards(tree: KdTree, shards: int) -> np.ndarray:
    """The shard of each leaf (-1 for inner nodes): the heaviest leaf goes to the lightest shard."""
    shard, filled = np.full(len(tree.dim), -1), np.zeros(shards)
    for leaf in sorted((n for n, c in enumerate(tree.child) if c < 0), key=lambda n: (-tree.weight[n], n)):
        shard[leaf] = filled.argmin()
        filled[shard[leaf]] += tree.weight[leaf]
    return shard


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every row of ``docs`` (``doc_id``, ``text``) and its place there.

    Returns ``doc_id``, ``size`` (bytes of the text, plus 1), ``text_crc32``, ``shard``
    and ``slot`` (0, 1, ... without gaps in each shard).  Shards have near equal sizes;
    equal texts stay together, so a text repeated beyond a shard's share makes its
    shard larger.  A null text counts as empty.  Other columns are ignored."""
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    points = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.log2(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))) + 1).alias("log_chars"))
        .withColumn("log_size", F.log2("size")))
    dims = ["text_crc32", "log_size", "log_chars"]
    total = points.agg(F.sum("size")).first()[0]
    if not total:
        return points.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    tree = grow_tree(points, dims, "size", total / (shards * LEAVES_PER_SHARD))
    shard_of = fill_shards(tree, shards)

    @F.pandas_udf("int")
    def find(*columns: pd.Series) -> pd.Series:
        return pd.Series(shard_of[tree.locate(np.stack([c.to_numpy(float) for c in columns], axis=1))])

    placed = materialize(points.withColumn("shard", find(*dims)))
    return running_position(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "shard", F.col("position").cast("long").alias("slot"))


def shard_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
