"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the unit sphere by random directions at their medians; vectors near
a border go to both sides.  Trees are fitted on a bounded sample, then every vector
is routed to its leaves.  Vectors that share a leaf are compared by cosine, in blocks
of bounded size, and pairs above the threshold are linked.  Equal vectors are one
vector to the search and count in full in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.llm.graph import connected_components
from brewlytics.session import materialize

SIMILAR = 0.95
TREES = 10
#: A vector within this distance of a border is routed to both sides.
SPILL = 0.02
#: Vectors that the trees are fitted on, at most.
SAMPLE = 30_000
#: Vectors that a leaf is meant to hold, and that one task compares with as many others.
LEAF = 2_000
SEED = 29


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and borders of a complete tree's inner nodes, level by level."""
    planes = unit_rows(rng.standard_normal((2 ** depth - 1, sample.shape[1])))
    borders, at = np.zeros(len(planes)), np.zeros(len(sample), int)
    for level in range(depth):
        for node in range(2 ** level - 1, 2 ** (level + 1) - 1):
            own = np.flatnonzero(at == node)
            if len(own):
                along = sample[own] @ planes[node]
                borders[node] = np.median(along)
                at[own] = 2 * node + 1 + (along > borders[node])
    return planes, borders


def leaves_of(units: np.ndarray, planes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves: each row appears once for every leaf that it is routed to."""
    rows, at = np.arange(len(units)), np.zeros(len(units), int)
    while len(at) and at[0] < len(planes):
        beyond = np.einsum("ij,ij->i", units[rows], planes[at]) - borders[at]
        left, right = beyond <= SPILL, beyond > -SPILL
        rows, at = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
    return rows, at


def _compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairs of similar vectors between two blocks of a leaf, or within one."""
    left, right = (pdf[pdf["block"] == b] for b in key[-2:])
    cosine = unit_rows(np.stack(left["vector"])) @ unit_rows(np.stack(right["vector"])).T if len(left) and len(right) else np.empty((0, 0))
    i, j = np.nonzero(cosine >= SIMILAR)
    a, b = left["rep"].to_numpy()[i], right["rep"].to_numpy()[j]
    once = a < b if key[-2] == key[-1] else a != b
    return pd.DataFrame({"a": np.minimum(a, b)[once], "b": np.maximum(a, b)[once]})


def similar_pairs(vectors: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of similar vectors (``rep``, ``vector``: arrays of doubles of one length ``dims``)."""
    pairs = None
    for dims, count in sorted(tuple(r) for r in vectors.groupBy("dims").count().collect()):
        own = vectors.filter(F.col("dims") == dims)
        sample = np.array([r[0] for r in own.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("vector").collect()])
        depth = int(np.ceil(np.log2(max(1, min(count / LEAF, len(sample) / 8)))))
        rng = np.random.default_rng(SEED)
        forest = [fit_tree(unit_rows(sample), depth, rng) for _ in range(TREES if depth else 1)]

        def route(batches: Iterator[pd.DataFrame], forest=forest) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    units = unit_rows(np.stack(batch["vector"]))
                    for tree, (planes, borders) in enumerate(forest):
                        rows, at = leaves_of(units, planes, borders)
                        yield pd.DataFrame({"leaf": at * len(forest) + tree, "rep": batch["rep"].to_numpy()[rows],
                                            "vector": batch["vector"].to_numpy()[rows]})

        routed = own.select("rep", "vector").mapInPandas(route, "leaf long, rep long, vector array<double>")
        blocks = routed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(float(LEAF))).cast("int").alias("blocks"))
        meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda other: F.struct(F.least("block", other).alias("l"), F.greatest("block", other).alias("r")))
        found = (routed.join(blocks.withColumnRenamed("leaf", "of"), F.col("leaf") == F.col("of"))
                 .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
                 .withColumn("meet", F.explode(meets))
                 .select("leaf", F.col("meet.l").alias("l"), F.col("meet.r").alias("r"), "block", "rep", "vector")
                 .groupBy("leaf", "l", "r").applyInPandas(_compare, "a long, b long").distinct())
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs if pairs is not None else vectors.sparkSession.createDataFrame([], "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """For every row of ``embeddings`` (``vec_id``, ``embedding``): its links and component.

    Returns ``vec_id``, ``n_links`` (other vectors of cosine 0.95 or more), ``component_id``
    (the smallest ``vec_id`` that links reach) and ``kept``, true for that vector.  No pair
    below the threshold is linked; a pair above it may be missed if all trees part it.
    Vectors that are null, empty or zero, or that have null or non-finite values, link with
    nothing; nor do vectors of different lengths.  Other columns are ignored."""
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.withColumn("digest", F.when(sound & F.col("vec_id").isNotNull(),
                                                        F.sha2(F.to_binary(F.array_join("vector", ","), F.lit("utf-8")), 256))))
    distinct = materialize(rows.filter("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dims", F.size("vector")))
    pairs = materialize(similar_pairs(distinct))
    copies = distinct.select(F.col("rep").alias("of"), "copies", F.col("digest").alias("key"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(copies, F.col("b") == F.col("of")).groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others")))
    near = connected_components(pairs, "a", "b").withColumnRenamed("node", "member")
    named = (copies.join(linked, F.col("of") == F.col("node"), "left").join(near, F.col("of") == F.col("member"), "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "of").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(named, F.col("digest") == F.col("key"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
