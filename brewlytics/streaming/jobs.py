"""Structured Streaming jobs over arriving review and crawl files.

Each job reads a landing folder of Parquet files as a stream and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off:
files already committed are not read again, and the state of running
aggregates (and of de-duplication by key) is restored from the checkpoint.

Results are written per micro-batch through ``foreachBatch``:

* the warehouse load appends only rows whose key is not yet in the table
  (idempotent if a batch is replayed after a failure);
* running aggregates are published as a version of a table per batch
  (complete output); a replayed batch repeats its version, which counts once.

No watermark is set: the jobs must count rows however late they arrive, so
de-duplication state holds every key seen.  The RocksDB state store keeps
that state on local disk of the executors rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewlytics.plans.ingest import REVIEW_SCHEMA, _read_reviews, merge_reviews
from brewlytics.sources.sinks import publish, read_published

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        try:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        except Exception:  # the provider cannot change once a query has used another one
            pass


def read_arrivals(spark: SparkSession, landing_dir: str, schema: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(query_writer, checkpoint_dir: str) -> StreamingQuery:
    q = (query_writer.option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def stream_reviews_to_warehouse(spark: SparkSession, landing_dir: str, beers: DataFrame,
                                reviewers: DataFrame, warehouse_dir: str, checkpoint_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Append arriving reviews to the warehouse once per review_id.

    Unknown beers or users go to quarantine; replays and repeats add nothing.
    Runs until the landing folder is drained, then returns the warehouse table.
    """
    _prepare(spark)
    stream = read_arrivals(spark, landing_dir, REVIEW_SCHEMA, files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        merge_reviews(batch.sparkSession, batch, beers, reviewers, warehouse_dir)

    _run(stream.writeStream.foreachBatch(load), checkpoint_dir)
    return _read_reviews(spark, f"{warehouse_dir}/reviews")


def _publish_each_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_dir, version=f"{batch_id:012d}")
    return write


def _clean_stream(stream: DataFrame) -> DataFrame:
    """Beer and score of each clean review, once; texts are dropped before the shuffle by review."""
    return (stream.filter(F.col("score").isNotNull() & (F.col("review_content") != ""))
            .select("review_id", "beer_id", "score").dropDuplicates(["review_id"]))


def stream_style_stats(spark: SparkSession, landing_dir: str, beers: DataFrame, styles: DataFrame,
                       out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count and mean score of clean reviews per style."""
    _prepare(spark)
    stream = _clean_stream(read_arrivals(spark, landing_dir, REVIEW_SCHEMA, files_per_batch))
    agg = (stream.join(beers.select("beer_id", "style_id"), "beer_id")
           .join(styles.select("style_id", "style_name"), "style_id")
           .groupBy("style_id", "style_name")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("mean_score")))
    _run(agg.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out_dir)),
         checkpoint_dir)
    return read_published(spark, out_dir)


def stream_daily_reviews(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Reviews per review day and their mean score, late rows counted in their day."""
    _prepare(spark)
    stream = read_arrivals(spark, landing_dir, REVIEW_SCHEMA, files_per_batch)
    agg = (stream.filter(F.col("review_date").isNotNull())
           .select("review_id", "review_date", "score").dropDuplicates(["review_id"])
           .groupBy("review_date")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("mean_score")))
    _run(agg.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out_dir)),
         checkpoint_dir)
    return read_published(spark, out_dir)


CRAWL_SCHEMA = ("page_url string, fetched_at timestamp, beer_name string, brewer_name string, "
                "beer_style string, distribution string, brewery_location string, "
                "commercial_desc string, stats string, reviews string, "
                "extra_attrs array<struct<name:string,value:string>>")


def stream_crawl_latest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Newest fetch of each crawled page, with the number of distinct fetch times."""
    _prepare(spark)
    stream = read_arrivals(spark, landing_dir, CRAWL_SCHEMA, files_per_batch)
    latest = (stream.dropDuplicates(["page_url", "fetched_at"])
              .groupBy("page_url")
              .agg(F.max_by(F.struct("fetched_at", "beer_name", "stats", "reviews"),
                            F.col("fetched_at")).alias("_r"),
                   F.count(F.lit(1)).alias("n_fetches"))
              .select("page_url", "_r.fetched_at", "_r.beer_name", "_r.stats", "_r.reviews",
                      "n_fetches"))
    _run(latest.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out_dir)),
         checkpoint_dir)
    return read_published(spark, out_dir)

