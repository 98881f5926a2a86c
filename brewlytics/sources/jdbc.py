"""Table transfer with a relational database over JDBC.

Connection settings (URL, user, password, driver) always come from the caller;
nothing is hard-coded.  Reads are split on a numeric column so each executor
reads a range; writes append in batches, one transaction per partition, so a
write is not atomic across partitions - load into a staging table and swap
when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table``, split into ``partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str],
               batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**options).mode("append").save())
