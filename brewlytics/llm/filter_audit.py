"""How filters of a corpus interact: what each would remove after any others have run.

Every filter has a table with the ids of the rows that fail it.  The survivors of a set
of filters are those of a smaller set without (left anti join) the ids of one more, and
what a further filter removes from them are the survivors among (left semi join) its
ids.  An order of filters only matters through the set that has run before each step, so
all orders follow from one number for each set and filter.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the rows of one repeated text are dealt to when they look up its first document.
SALTS = 32
COUNTED = ("removed", "good_lost", "toxic_lost")


def later_copies(texts: DataFrame) -> DataFrame:
    """``row`` of every document whose text a smaller ``doc_id`` has too (``row``, ``doc_id``, ``digest`` of the text).

    Rows without an id neither fail nor make others fail."""
    repeated = (texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .filter("first_id < last_id").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return (texts.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(repeated, ["digest", "salt"])
            .filter("doc_id > first_id").select("row"))


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: too short, too repetitive, too many capitals, characters of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("long") > 5 * F.length(text), "D": F.regexp_like(text, F.lit("[#$%&*|]"))}


def surviving(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` repeated for every set of filters that they pass, with the set as ``before`` (a bit for each filter)."""
    kept = rows.withColumn("before", F.lit(0))
    for place, ids in enumerate(failing.values()):
        passed = kept.join(ids, "row", "left_anti").withColumn("before", F.col("before") + (1 << place))
        kept = materialize(kept.unionByName(passed))
    return kept


def filter_steps(names: list[str]) -> list[tuple[str, int, str, int]]:
    """Every order of the filters: its name, and for each step the filter and the set of those before it."""
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, name, before))
            before |= 1 << names.index(name)
    return steps


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The effect of every filter at every place of every order, for each part of the rows.

    ``rows`` has one row for each document: ``row`` (unique), ``part``, and whether it is
    ``good`` or ``toxic`` (null: no).  ``failing`` names the filters, a handful, and gives
    each one's table of failing ``row``.  Returns, for each ``part``, ``filter_order`` and
    ``step``: how many rows are ``kept`` after the step and ``removed`` by it; how many its
    filter would also have removed but earlier ones did (``redundant``); how many fail
    this filter alone (``unique_fails``); the good and the toxic rows among the removed
    (``good_lost``, ``toxic_lost``); and ``shapley``, what the filter removes, summed over
    all orders.  Parts without failing rows are there with zeros; no rows give no parts."""
    names = list(failing)
    every_id = reduce(DataFrame.unionByName, failing.values())
    sets = surviving(rows.join(every_id, "row", "left_semi"), failing)
    lost = [sets.filter(F.col("before").bitwiseAND(1 << place) == 0).join(ids, "row", "left_semi")
            .groupBy("part", "before").agg(F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"),
                                           F.count_if("toxic").alias("toxic_lost"))
            .withColumn("name", F.lit(name)) for place, (name, ids) in enumerate(failing.items())]
    lost = materialize(reduce(DataFrame.unionByName, lost))
    steps = rows.sparkSession.createDataFrame(
        [(i, *step) for i, step in enumerate(filter_steps(names))], "place int, filter_order string, step int, name string, before int")
    places = F.explode(F.sequence(F.lit(0), F.lit(math.factorial(len(names)) * len(names) - 1)))
    # a part has one row for each step of each order, whatever its size
    grid = (rows.groupBy("part").agg(F.count(F.lit(1)).alias("total")).withColumn("place", places).join(F.broadcast(steps), "place")
            .join(lost, ["part", "name", "before"], "left").fillna(0, COUNTED))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("part", "name")
    removed_after = lambda filters: F.max(F.when(F.bit_count("before") == filters, F.col("removed"))).over(own)
    return grid.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (removed_after(0) - F.col("removed")).alias("redundant"), removed_after(len(names) - 1).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(own).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interaction of five usual filters over ``docs`` (``doc_id``, ``text``, ``source``), for each source.

    A: too few words.  B: too many repeated words.  C: too many capitals.  D: characters
    of markup.  E: a smaller ``doc_id`` has the same text.  ``labels`` tells which
    documents are good (``quality``) or toxic; unlabelled ones are neither.  A null text
    counts as empty, a null source as the source ''.  Rows that repeat a ``doc_id``
    count as documents of their own.  Other columns are ignored."""
    text = F.col("text")
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    checks = text_filters(text)
    seen = materialize(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                                    *(failed.alias(name) for name, failed in checks.items())))
    known = labels.groupBy(F.col("doc_id").alias("of")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = materialize(seen.join(known, F.col("doc_id") == F.col("of"), "left").select("row", "part", "good", "toxic"))
    failing = {name: seen.filter(name).select("row") for name in checks} | {"E": materialize(later_copies(seen))}
    return audit_filters(rows, failing)


def audit_corpus_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of the usual filters over all documents."""
    return audit_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
