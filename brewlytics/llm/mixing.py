"""Mixing sources to target weights, in whole blocks of words.

Targets share a budget of words by weight, capped for small sources.  Blocks of
equal size go to sources by the highest quotients target / (2 k + 1) (Sainte-Lague),
shard after shard, which gives every source an integer quota in each shard.  The
quota is then taken from the source's stream of documents, which stands in a
seeded order: a run of blocks from a seeded start, round and round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.llm.ordering import running_position
from brewlytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: No source, and no document, is taken more often than this.
REPEATS = 2
BLOCK_WORDS = 32
SHARDS = 16
SEED = 17


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target``, the words to take, to one row per source (``source``, ``source_size``).

    The budget is shared by weight; a source stops at ``REPEATS`` times its size, and
    what is over goes to the others by weight.  The fill level at which this settles
    is the largest of the levels reached when the sources are capped one by one in
    order of size per weight."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weights = F.array(*map(F.lit, WEIGHTS))
    return (sizes.withColumn("weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
            .withColumn("most", F.col("source_size") * float(REPEATS)).withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * SHARE)
            .withColumn("capped", F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max((F.col("budget") - F.col("capped")) / F.col("open")).over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Add ``quotas``: how many blocks of the source the first 1, 2, ... ``shards`` shards hold.

    Seats go to the highest quotients.  For a shard that ends at seat n, a source's
    quota is near its share of n; only the quotients around it are ranked."""
    totals = Window.partitionBy()
    seats = (targets.withColumn("total", F.sum("target").over(totals)).withColumn("sources", F.count(F.lit(1)).over(totals))
             .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
             .withColumn("house", F.round(F.col("total") / block_words * F.col("shard") / shards).cast("long"))
             .withColumn("part", F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0))
             .withColumn("off", F.ceil(F.col("part") * F.col("sources") / 2).cast("long") + 1)
             .withColumn("near", F.floor(F.col("part") * F.col("house") + 0.5).cast("long"))
             .withColumn("sure", F.greatest(F.col("near") - F.col("off"), F.lit(0))))
    ranked = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").asc_nulls_last())
    by_shard = Window.partitionBy("shard")
    left = seats.withColumn("left", F.col("house") - F.sum("sure").over(by_shard))
    won = (left.withColumn("seat", F.explode(F.sequence("sure", F.col("near") + F.col("off"))))
           .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1))
           .withColumn("won", ((F.row_number().over(ranked) <= F.col("left")) & (F.col("target") > 0)).cast("long")))
    return (won.groupBy("source", "source_size", "target", "shard").agg((F.first("sure") + F.sum("won")).alias("quota"))
            .groupBy("source", "source_size", "target")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "quota"))), lambda x: x["quota"]).alias("quotas")))


def _overlap(start: str, end: str) -> F.Column:
    """Words of the document, at ``position`` in its source, that lie in a range of the source's words."""
    first = F.greatest(F.col("position"), F.expr(start))
    last = F.least(F.col("position") + F.col("size"), F.expr(end))
    return F.struct((first - F.col("position")).alias("skip"), F.greatest(last - first, F.lit(0)).alias("words"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted), ``passes`` (times that the whole document is
    taken), ``cuts`` (up to two further stretches, as words to skip and to take) and
    ``shard``, the first that receives words of it.  A null source is a source of its
    own, the last by name; null and blank texts have size 0 and nothing is taken of
    them.  Other columns are ignored.  Equal inputs give equal results."""
    rows = materialize(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (block_quotas(source_targets(sizes)).withColumnRenamed("source", "of")
               .withColumn("of", F.coalesce(F.concat(F.lit("="), "of"), F.lit("")))
               .withColumn("run", F.least(F.element_at("quotas", -1) * BLOCK_WORDS, F.col("source_size") * REPEATS))
               .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("run div source_size")).otherwise(0))
               .withColumn("rest", F.col("run") - F.col("passes") * F.col("source_size"))
               .withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)))
               .withColumn("first", F.pmod(F.xxhash64(F.lit(SEED), "of"), "blocks") * BLOCK_WORDS))
    placed = running_position(rows, "name", "doc_id", "size", SEED).join(sources, F.col("name") == F.col("of"))
    cuts = F.filter(F.array(_overlap("first", "least(first + rest, source_size)"), _overlap("0", "first + rest - source_size")),
                    lambda cut: cut["words"] > 0)
    turn = F.when(F.expr("position < first and position + size > first"), F.lit(0)).otherwise(
        F.expr("pmod(position - first, greatest(source_size, 1))"))
    return (placed.withColumn("cuts", cuts)
            .withColumn("taken", F.col("passes") * F.col("size") + F.aggregate("cuts", F.lit(0).cast("long"), lambda n, cut: n + cut["words"]))
            .withColumn("block", F.floor(turn / BLOCK_WORDS))
            .withColumn("shard", F.when(F.col("taken") > 0, F.size(F.filter("quotas", lambda quota: quota <= F.col("block")))))
            .select("doc_id", "size", "source", "source_size", "target", "taken", "passes", "cuts", "shard"))


def mix_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that a document is taken.

    The one or two documents of a source at which its quota begins and ends are taken
    in part: their text is cut to these words.  Rows that repeat a ``doc_id`` are
    taken alike."""
    taken = (mix_sources(docs).filter("taken > 0").dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_taken_id"), F.col("size").alias("_taken_size"),
                     F.concat(F.array_repeat(F.struct(F.lit(0).cast("long").alias("skip"), F.col("size").alias("words")),
                                             F.col("passes").cast("int")), "cuts").alias("_taken_cuts")))
    text = F.when(F.col("_taken_cut.words") == F.col("_taken_size"), F.col("text")).otherwise(F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("_taken_cut.skip").cast("int") + 1,
        F.col("_taken_cut.words").cast("int")), " "))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["_taken_id"]))
            .withColumn("_taken_cut", F.explode("_taken_cuts")).withColumn("text", text).select(*docs.columns))
