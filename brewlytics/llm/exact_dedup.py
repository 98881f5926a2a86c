"""Exact duplicates among documents, safe for texts that a large share of rows repeat.

Equal texts are combined three times, always by full content: within each task, then
within salted groups of a digest, then over all salts.  A text that fills a third of
the corpus so arrives as a few rows.  Documents find their group by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.session import materialize

SALTS = 32


def _combine(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): which copy of its text stays.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when they are the
    same characters; a null text counts as empty.  Rows that repeat a ``doc_id`` and
    text are decided alike; a null ``doc_id`` stays only if the text has no other.
    Other columns are ignored."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    by_task = texts.select("digest", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                           (F.spark_partition_id() % SALTS).alias("salt"))
    groups = materialize(_combine(_combine(by_task, "digest", "salt", "text"), "digest", "text")
                         .select(F.col("digest").alias("of"), "keep_id", "group_size"))
    if groups.count() != groups.select("of").distinct().count():
        raise ValueError("two different texts have the same SHA-256 digest")
    return (texts.select("doc_id", "digest").join(groups, F.col("digest") == F.col("of"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without exact copies: of each text the largest ``doc_id`` stays."""
    kept = exact_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
