"""Headerless CSV files of the warehouse tables, and one-word-per-line lists.

``read_table_csv`` reads a table written by ``export_wide_tsv`` (or any
headerless, RFC 4180 quoted file of the same columns) with its explicit
schema.  Malformed lines are kept, not dropped: their raw text lands in
``_corrupt_record`` and ``is_valid`` is false, so a caller can route them to a
reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.functions.text import clean_stop_words

TABLE_SCHEMAS = {
    "beers": "beer_id bigint, beer_name string, brewery_id bigint, style_id bigint, "
             "distribution_id bigint, commercial_desc string, ratings_count double, ratings_mean double, "
             "ratings_weighted double, est_calories double, abv double, ibu double",
    "reviews": "review_id bigint, beer_id bigint, score double, aroma double, appearance double, "
               "taste double, palate double, overall double, user_id bigint, review_location string, "
               "review_date date, review_content string",
    "breweries": "brewery_id bigint, brewery_name string, brewery_location string",
    "reviewers": "user_id bigint, user_name string",
    "styles": "style_id bigint, style_name string",
    "distributions": "distribution_id bigint, distribution_desc string",
}


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table from headerless CSV; '' stays '' (written as ``""``) and empty is NULL."""
    schema = TABLE_SCHEMAS[table] + ", _corrupt_record string"
    df = (spark.read.schema(schema)
          .option("header", "false").option("escape", '"').option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "\u0001").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record")
          .csv(path))
    return df.withColumn("is_valid", F.col("_corrupt_record").isNull())


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Words from text files with one word per line, cleaned like the stop set."""
    return clean_stop_words(spark.read.text(path).withColumnRenamed("value", "word"))
