"""The crawler's JSON export as a source of crawl page rows.

An export is one nested document per file: ``tiles[0].results[0].pages`` holds
the pages, each with its URL and a list of attribute maps (the first one is
the page's attributes), and ``tiles[0].schemas`` lists the attribute names.
The reader takes a folder of such files with an explicit schema (one task per
file for multi-line JSON), explodes the pages and repartitions them, so the
rest of the crawl pipeline runs in parallel whatever the file sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators.crawl import TEXT_ATTRIBUTES

EXPORT_SCHEMA = (
    "tiles array<struct<"
    "schemas: map<string, struct<outputProperties: array<struct<name: string>>>>, "
    "results: array<struct<pages: array<struct<pageUrl: string, "
    "results: array<map<string, string>>>>>>>>"
)


def read_export(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """(page_url, attrs map<string,string>) for every page of the exports under ``path``."""
    raw = spark.read.schema(EXPORT_SCHEMA).option("multiLine", "true").json(path)
    pages = raw.select(F.explode(F.col("tiles")[0]["results"][0]["pages"]).alias("p")).select(
        F.col("p.pageUrl").alias("page_url"), F.col("p.results")[0].alias("attrs"))
    n = partitions or spark.sparkContext.defaultParallelism
    return pages.repartition(n, "page_url")


def attribute_names(spark: SparkSession, path: str) -> DataFrame:
    """Attribute names listed in the exports' embedded schemas."""
    raw = spark.read.schema(EXPORT_SCHEMA).option("multiLine", "true").json(path)
    schemas = raw.select(F.explode(F.map_values(F.col("tiles")[0]["schemas"])).alias("s"))
    return schemas.select(F.explode("s.outputProperties").alias("o")).select(
        F.col("o.name").alias("attribute")).distinct()


def as_crawl_pages(pages: DataFrame, fetched_at=None) -> DataFrame:
    """Crawl page rows (the ``crawl_pages`` layout) from exported pages.

    Known attributes become columns (NULL when absent); every other attribute
    goes to ``extra_attrs``."""
    known = F.array(*[F.lit(a) for a in TEXT_ATTRIBUTES])
    extra = F.map_filter("attrs", lambda k, v: ~F.array_contains(known, k))
    cols = [F.col("attrs")[a].alias(a) for a in TEXT_ATTRIBUTES]
    ts = F.lit(fetched_at).cast("timestamp") if fetched_at is not None else F.lit(None).cast("timestamp")
    return pages.select(
        "page_url", ts.alias("fetched_at"), *cols,
        F.transform(F.map_entries(extra), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
        .alias("extra_attrs"))
