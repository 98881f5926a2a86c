"""Spark session settings and the shared work folder.

Jobs that write models, published tables or streaming state need a folder that
every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; the job reads it from the session.  Only a local
session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # a hot key is split even if that costs a later shuffle, where both sides come straight from a shuffle
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "brewlytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without one gets a new folder; a cluster session
    without one is an error, since a machine-local folder would be invisible to
    other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="brewlytics-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_stored(spark: SparkSession, path: str, schema: str):
    """A stored table, or no rows of its schema before its first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and continue from the copy.

    Cuts the lineage (a lost executor recomputes from the copy, not from the
    sources) and keeps later plans small when one input feeds several
    branches.  The eager checkpoint computes the input once, in the job that
    writes it.  Steps that number rows by partition (dense ids) rely on this:
    the numbering is read back from the copy, never recomputed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A sortable id for one load or publication."""
    import time
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
