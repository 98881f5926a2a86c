"""URL filter: rules first, then the reputation of the page's host.

A host's share of bad pages is estimated from the pages with labels.  Few labels say
little, so each host is shrunk towards its registered domain, the domain towards its
suffix and the suffix towards all pages, by beta-binomial priors whose strength comes
from how much the members of a level differ.  A host is blocked when the lower bound
of its posterior share is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.session import materialize

#: Host and path of each rule with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Second-level names under which domains are registered, as in example.co.uk.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A host is blocked when surely more than this share of its pages is bad, by the bound below.
WORST_SHARE = 0.5
#: Standard deviations below the mean at which the posterior is bounded.
BOUND = 1.64
LEVELS = ("suffix", "domain", "host")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty for a null url or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the url's path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_domain(pages: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of each host, without user names and ports."""
    labels = F.split(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_SECOND_LEVELS)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return (pages.withColumn("suffix", F.when(shared, last(2)).otherwise(last(1)))
            .withColumn("domain", F.when(shared, last(3)).otherwise(last(2))))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and ``bad_share_low`` from rows of ``host`` and ``bad`` (null: not labelled)."""
    hosts = materialize(_with_domain(outcomes.groupBy("host").agg(
        F.count("bad").alias("host_n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("host_bad"))))
    total, bad = hosts.agg(F.sum("host_n"), F.sum("host_bad")).first()
    known = hosts.withColumn("mean", F.lit((bad or 0) / total if total else 0.0))
    for level in LEVELS:
        if level != "host":
            sums = hosts.groupBy(F.col(level).alias("of")).agg(F.sum("host_n").alias(f"{level}_n"), F.sum("host_bad").alias(f"{level}_bad"))
            known = known.join(sums, F.col(level) == F.col("of")).drop("of")
        n, hits, spread = F.col(f"{level}_n"), F.col(f"{level}_bad"), F.col("mean") * (1 - F.col("mean"))
        excess, room = (known.select(level, "mean", n, hits).distinct()
                        .agg(F.sum(F.pow(hits - n * F.col("mean"), 2) - n * spread), F.sum(n * (n - 1) * spread)).first())
        alike = min(max(excess / room if room else 0.0, 0.001), 0.9)
        strength = 1 / alike - 1
        known = known.withColumn("prior", F.col("mean")).withColumn("mean", (hits + strength * F.col("mean")) / (n + strength))
    weight = F.col("host_n") + strength
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (weight + 1))
    return known.select("host", F.col("mean").alias("bad_share"), F.greatest(F.col("mean") - BOUND * deviation, F.lit(0.0)).alias("bad_share_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` (``page_id``, ``bad``: 0 or 1) says how labelled pages turned out.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's
    ``bad_share`` and ``bad_share_low``.  Urls without host share one reputation, that
    of the empty host.  Repeated outcomes of a page count once, as the worst.  Other
    columns are ignored."""
    host, path = split_url(F.col("url").cast("string"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.groupBy(F.col("page_id").alias("of")).agg(F.max("bad").alias("bad"))
    known = host_reputations(urls.join(labelled, F.col("page_id") == F.col("of"), "left").select("host", "bad"))
    verdicts = F.array([F.lit(rules[r]) for r in rules]) if rules else F.array(F.lit("allow"))
    by_rule = F.element_at(verdicts, F.array_position(F.array([F.lit(r) for r in rules] or [F.lit("")]), F.col("rule")).cast("int"))
    return (urls.join(known.withColumnRenamed("host", "of"), F.col("host") == F.col("of"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule)
                        .when(F.col("bad_share_low") > WORST_SHARE, "block").otherwise("allow"))
            .select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every crawled page; labels of low quality or toxicity count as bad outcomes."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
