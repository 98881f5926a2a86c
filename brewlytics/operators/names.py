"""Names that differ in few characters, found without comparing all pairs.

Two names match if at most a tenth of the longer one's characters must be inserted,
deleted or replaced.  Cut the longer name into one piece more than that number: one piece
at least stands unchanged in the shorter name, near its old place.  Names are joined on
such pieces and only then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.session import materialize

#: A name of this many characters may differ in one.
LENGTH_PER_EDIT = 10


def comparable(name: Column) -> Column:
    """A name in lower case with single blanks between its words."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def _piece_start(length: Column, edits: Column, piece: Column) -> Column:
    """Where piece 0, 1, ... of a name begins, from 0."""
    return F.floor(length * piece / (edits + 1)).cast("int")


def near_names(names: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``distance`` for every two different names (``name``, unique) that match, in both directions."""
    edits = F.floor(F.col("length") / LENGTH_PER_EDIT).cast("int")
    sized = names.withColumn("length", F.length("name")).filter("length > 0")
    pieces = (sized.filter(edits > 0).withColumn("edits", edits).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
              .withColumn("from", _piece_start(F.col("length"), F.col("edits"), F.col("piece")))
              .withColumn("to", _piece_start(F.col("length"), F.col("edits"), F.col("piece") + 1))
              .select(F.col("name").alias("a"), "length", "piece", F.substring("name", F.col("from") + 1, F.col("to") - F.col("from")).alias("text")))
    # the longer names that a name may match have up to a ninth more characters
    longest = F.floor(F.col("own") * LENGTH_PER_EDIT / F.lit(LENGTH_PER_EDIT - 1)).cast("int")
    probes = (sized.withColumnRenamed("length", "own").withColumn("length", F.explode(F.sequence("own", longest)))
              .withColumn("edits", edits).filter("edits > 0 and length - own <= edits")
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
              .withColumn("from", _piece_start(F.col("length"), F.col("edits"), F.col("piece")))
              .withColumn("to", _piece_start(F.col("length"), F.col("edits"), F.col("piece") + 1))
              .withColumn("at", F.explode(F.sequence(F.greatest(F.col("from") - F.col("edits"), F.lit(0)), F.col("from") + F.col("edits"))))
              .filter(F.col("at") + F.col("to") - F.col("from") <= F.col("own"))
              .select(F.col("name").alias("b"), "length", "piece", F.substring("name", F.col("at") + 1, F.col("to") - F.col("from")).alias("text")))
    found = (pieces.join(probes.distinct(), ["length", "piece", "text"]).filter("a != b").select("a", "b", F.col("length")).distinct()
             .withColumn("distance", F.levenshtein("a", "b")).filter(F.col("distance") <= edits).select("a", "b", "distance"))
    return found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance")).distinct()


def nearest_names(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Each row whose name another row's name matches, with the nearest such row.

    Returns ``key``, ``name``, ``match_id``, ``match_name`` and ``distance``; ties go to
    the smallest ``key``.  Rows with equal names are measured once, together."""
    named = materialize(rows.select(F.col(key).alias("id"), F.col(name).alias("stored"), comparable(F.col(name)).alias("name"))
                        .filter("id is not null and name != ''").dropDuplicates(["id"]))
    by_id = Window.partitionBy("name").orderBy("id")
    first_two = (named.withColumn("place", F.row_number().over(by_id)).filter("place <= 2").groupBy("name")
                 .agg(F.min("id").alias("first_id"), F.max("id").alias("second_id")))
    nearest = (near_names(first_two.select("name")).join(first_two.select(F.col("name").alias("b"), "first_id"), "b")
               .groupBy(F.col("a").alias("name")).agg(F.min(F.struct("distance", F.col("first_id").alias("id"))).alias("other")))
    equal = F.when(F.col("first_id") != F.col("second_id"), F.struct(
        F.lit(0).alias("distance"), F.when(F.col("id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id")).alias("id")))
    matched = (named.join(first_two, "name").join(nearest, "name", "left").withColumn("match", F.coalesce(equal, "other"))
               .filter("match is not null").select("id", "stored", F.col("match.id").alias("match_id"), F.col("match.distance").alias("distance")))
    return (matched.join(named.select(F.col("id").alias("match_id"), F.col("stored").alias("match_name")), "match_id")
            .select(F.col("id").alias(key), F.col("stored").alias(name), "match_id", "match_name", "distance"))
