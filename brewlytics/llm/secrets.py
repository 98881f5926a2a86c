"""Secrets in texts: certain patterns, and credentials whose parts stand apart.

Assignments, access identifiers and long hexadecimal strings are reported wherever
they occur.  A bare random-looking string or an endpoint proves nothing alone.  It is
reported when the parts complement each other: the string near an access identifier,
or both string and endpoint near each other.  Nearness is an interval join of the
parts of a document, done with the nearest part on either side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.session import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Kinds that are certain: pattern, the group that must have a length, and that length.
CERTAIN = {"assign": (ASSIGN, 2, 6), "access": (ACCESS, 0, 20), "hex": (HEX, 0, 24)}
#: Runs of at least 32 key characters, and how many different ones they must have.
BARE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}"
DISTINCT = 8
ENDPOINT = r"""https?://[^\s"'<>]+"""
#: Characters within which parts belong together.
SCOPE = 300


def running_total(numbers: Column) -> Column:
    """The sums of an array's first 1, 2, ... elements.

    Each step adds the total that stands twice as far back, so n elements take n log n time."""
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(doublings, numbers, lambda totals, step: F.transform(
        totals, lambda total, i: total + F.coalesce(F.get(totals, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0))))


def spans(text: Column, pattern: str, group: int = 0, good: Callable[[Column], Column] | None = None) -> Column:
    """``start`` and ``end`` (code points, end exclusive) of all matches, or of those whose ``group`` is ``good``.

    The lengths of the matches and of the pieces between them add up to the places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(matches, F.length)
    ends = running_total(F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lengths, lambda piece, length: F.length(piece) + length))
    found = F.zip_with(ends, lengths, lambda end, length: F.struct((end - length).alias("start"), end.alias("end")))
    if good:
        groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        marked = F.zip_with(found, groups, lambda span, s: F.struct(span.alias("span"), good(s).alias("good")))
        found = F.transform(F.filter(marked, lambda m: m["good"]), lambda m: m["span"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _certain(text: Column, kind: str) -> Column:
    pattern, group, least = CERTAIN[kind]
    return spans(text, pattern, group, lambda s: F.length(s) >= least)


def _long_hex(text: Column) -> Column:
    return spans(text, HEX.replace("+", "{24,}"))


def _bare(text: Column) -> Column:
    return spans(text, BARE, 0, lambda s: F.size(F.array_distinct(F.split(s, ""))) >= DISTINCT)


def _named(found: Column, kind: str, rank: int = 0) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(found: dict[str, Column]) -> Column:
    """All spans as ``kind:start:end``, by start and then by kind in the given order, joined with commas."""
    rows = F.concat(*(_named(column, kind, rank) for rank, (kind, column) in enumerate(found.items())))
    return F.array_join(F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def linked_parts(found: DataFrame) -> DataFrame:
    """The bare strings and endpoints of each text (``doc_id``, ``text_key``) that stand near a complementary part.

    Strings that overlap a certain span are left out."""
    parts = (found.filter((F.size("bare") > 0) & (F.size("access") + F.size("endpoint") > 0))
             .select("doc_id", "text_key", F.explode(F.concat(*(_named(F.col(kind), kind) for kind in (*CERTAIN, "bare", "endpoint")))).alias("part"))
             .select("doc_id", "text_key", "part.start", "part.end", "part.kind").distinct())
    # what follows is looked up in the reverse order, since frames that reach to the end take quadratic time
    in_text, certain = Window.partitionBy("doc_id", "text_key"), F.col("kind").isin(*CERTAIN)
    since = F.max(F.when(certain, F.col("end"))).over(in_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    until = F.min(F.when(certain, F.col("start"))).over(in_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    inside = F.coalesce(since > F.col("start"), F.lit(False)) | F.coalesce(until < F.col("end"), F.lit(False))
    parts = parts.withColumn("inside", inside).filter("kind in ('access', 'endpoint') or kind = 'bare' and not inside").drop("inside")
    # each part begins and ends at a place of its own, so that parts which overlap are never near each other
    parts = (parts.withColumn("place", F.explode(F.array(F.struct(F.col("end").alias("at"), F.lit(0).alias("opens")),
                                                         F.struct(F.col("start").alias("at"), F.lit(1).alias("opens")))))
             .select("*", "place.at", "place.opens"))
    before = in_text.orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, -1)
    after = in_text.orderBy(F.desc("at"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, -1)
    place = lambda kind, opens: F.when((F.col("kind") == kind) & (F.col("opens") == opens), F.col("at"))
    near = lambda kind: F.coalesce(F.when(F.col("opens") == 1, F.col("at") - F.max(place(kind, 0)).over(before) <= SCOPE)
                                   .otherwise(F.min(place(kind, 1)).over(after) - F.col("at") <= SCOPE), F.lit(False))
    linked = F.when(F.col("kind") == "bare", near("access") | near("endpoint")).when(F.col("kind") == "endpoint", near("bare"))
    span = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.struct("start", "end")))
    return (parts.withColumn("linked", linked).filter("linked").groupBy("doc_id", "text_key")
            .agg(span("bare").alias("key_part"), span("endpoint").alias("endpoint_part")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the spans of each certain kind (``assign``, ``access``, ``hex``),
    and ``key_part`` and ``endpoint_part``, the weak candidates that complement each
    other.  A null text counts as empty.  Strings inside a certain span are no weak
    candidates.  Rows that repeat a ``doc_id`` keep their own findings.  Other columns
    are ignored."""
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = materialize(found.select(
        "doc_id", F.xxhash64("text").alias("text_key"), _certain(text, "assign").alias("assign"),
        _certain(text, "access").alias("access"), _long_hex(text).alias("hex"),
        _bare(text).alias("bare"), spans(text, ENDPOINT).alias("endpoint")))
    linked = linked_parts(found).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "key_part", "endpoint_part")
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return (found.join(linked, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
            .select("doc_id", *CERTAIN, *(F.coalesce(c, empty).alias(c) for c in ("key_part", "endpoint_part"))))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = {kind: F.col(kind) for kind in (*CERTAIN, "key_part", "endpoint_part")}
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in CERTAIN),
        F.sha2(_listed({kind: kinds[kind] for kind in CERTAIN}), 256).alias("base_sha256"), _listed(kinds).alias("spans"))
