"""What reviewers say about each beer: its traits, and the style that its reviews suggest.

A beer's profile sums the term frequencies of all its clean reviews, cut to the
terms that reviewers use for beers they love or hate.  A profile so holds at most
twice ``VOCABULARY_K`` terms, however many reviews a beer has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.functions.numeric import round_half_away
from brewlytics.operators import text_features as T
from brewlytics.plans.common import CLEAN_SQL, clean
from brewlytics.plans.text import (VOCABULARY_K, _vocabulary_sql, stop_words, train_docs_sql, vocabulary_of,
                                   weighted_docs)
from brewlytics.session import materialize, run_folder
from brewlytics.sources.sinks import publish, read_published
from brewlytics.sources.tables import Warehouse

TRAITS = 10
#: Beers whose profiles one step compares with all styles.
CHUNK = 1024


def beer_profiles(spark: SparkSession, data_dir: str, k: int = VOCABULARY_K) -> tuple[DataFrame, DataFrame]:
    """(``beer_id``, ``term``, ``weight``) over all clean reviews, and the vocabulary (``term``, ``side``)."""
    rows = clean(spark, data_dir).withColumn("is_train", F.lit(True))
    docs = materialize(weighted_docs(rows, stop_words(spark, data_dir)))
    vocabulary = materialize(vocabulary_of(docs, k).select("term", "side"))
    profiles = T.weighted_profile(docs, "beer_id").join(F.broadcast(vocabulary.select("term")), "term", "left_semi")
    return profiles.select("beer_id", "term", "weight"), vocabulary


def publish_beer_traits(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The ten loved or hated terms used most for each beer, published as a versioned table."""
    profiles, vocabulary = beer_profiles(spark, data_dir)
    by_weight = Window.partitionBy("beer_id").orderBy(F.desc("weight"), "term")
    traits = (profiles.join(Warehouse(spark, data_dir).beers.select("beer_id"), "beer_id", "left_semi")
              .withColumn("weight", round_half_away(F.col("weight"), 9))
              .withColumn("rank", F.row_number().over(by_weight)).filter(F.col("rank") <= TRAITS)
              .join(F.broadcast(vocabulary), "term").select("beer_id", "rank", "term", "weight", "side"))
    table_dir = table_dir or run_folder(spark, "beer_traits")
    publish(traits, table_dir)
    return read_published(spark, table_dir)


def nearest_styles(beers: np.ndarray, own: np.ndarray, styles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and cosine of the style profile nearest to each beer profile (rows).

    ``own`` is the style that holds the beer's profile, which is taken out before the
    two are compared; -1 if there is none."""
    norms = np.sqrt((beers * beers).sum(axis=1))
    lengths = np.broadcast_to(np.sqrt((styles * styles).sum(axis=1)), (len(beers), len(styles))).copy()
    dots = beers @ styles.T
    listed = np.flatnonzero(own >= 0)
    others = styles[own[listed]] - beers[listed]
    others[np.abs(others) <= 1e-12 * beers[listed]] = 0.0
    dots[listed, own[listed]] = (others * beers[listed]).sum(axis=1)
    lengths[listed, own[listed]] = np.sqrt((others * others).sum(axis=1))
    cosines = np.divide(dots, lengths * norms[:, None], out=np.zeros_like(dots), where=lengths > 0)
    best = np.round(cosines, 12).argmax(axis=1)
    return best, cosines[np.arange(len(beers)), best]


def match_styles(profiles: DataFrame, beers: DataFrame, styles: DataFrame) -> DataFrame:
    """For each beer with a profile, the style whose other beers are described most alike.

    The styles' profiles are a table of styles by terms, both of fixed size, which every
    task holds.  Ties go to the smallest ``style_id``."""
    named = sorted((r["style_id"], r["style_name"]) for r in styles.filter("style_name != ''").select("style_id", "style_name").collect())
    listed = materialize(profiles.join(beers.select("beer_id", "style_id"), "beer_id"))
    sums = listed.groupBy("style_id", "term").agg(F.sum("weight").alias("weight")).toPandas()
    terms = {t: i for i, t in enumerate(sorted(set(sums["term"])))}
    place = {style_id: i for i, (style_id, _) in enumerate(named)}
    table = np.zeros((len(named), len(terms)))
    for style_id, term, weight in sums.itertuples(index=False):
        if style_id in place:
            table[place[style_id], terms[term]] = weight

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                some = batch.iloc[start:start + CHUNK]
                rows = np.repeat(np.arange(len(some)), some["terms"].map(len))
                vectors = np.zeros((len(some), len(terms)))
                vectors[rows, [terms[t] for own in some["terms"] for t in own]] = np.concatenate(some["weights"].to_list())
                own = np.array([place.get(s, -1) for s in some["listed_style_id"]])
                best, cosine = nearest_styles(vectors, own, table)
                found = [named[b] if c > 0 else (None, None) for b, c in zip(best, cosine)]
                yield pd.DataFrame({
                    "beer_id": some["beer_id"], "listed_style_id": some["listed_style_id"],
                    "style_id": pd.array([s for s, _ in found], "Int64"), "style_name": [n for _, n in found],
                    "similarity": pd.array([c if c > 0 else None for c in cosine], "Float64")})

    if not named:
        return listed.select("beer_id", F.col("style_id").alias("listed_style_id"), F.lit(None).cast("bigint").alias("style_id"),
                             F.lit(None).cast("string").alias("style_name"), F.lit(None).cast("double").alias("similarity")).distinct()
    vectors = listed.groupBy("beer_id", F.col("style_id").alias("listed_style_id")).agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    return vectors.mapInPandas(match, "beer_id long, listed_style_id long, style_id long, style_name string, similarity double")


def identify_beer_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The style that each beer's reviews suggest, beside the one it is listed under."""
    w = Warehouse(spark, data_dir)
    return match_styles(beer_profiles(spark, data_dir)[0], w.beers, w.styles)


_PROFILES_SQL = train_docs_sql(CLEAN_SQL + ", split AS (SELECT *, true AS is_train FROM clean)") + _vocabulary_sql(
    VOCABULARY_K) + ", prof AS (SELECT beer_id, term, weight FROM itp WHERE term IN (SELECT term FROM vocab))"

PUBLISH_BEER_TRAITS_SQL = _PROFILES_SQL + f""",
ranked AS (SELECT beer_id, term, round(weight, 9) AS weight, CAST(row_number() OVER (
             PARTITION BY beer_id ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank
           FROM prof WHERE beer_id IN (SELECT beer_id FROM beers))
SELECT beer_id, rank, term, ranked.weight, side FROM ranked JOIN vocab USING (term) WHERE rank <= {TRAITS}
"""

IDENTIFY_BEER_STYLES_SQL = _PROFILES_SQL + """,
bp AS (SELECT p.*, b.style_id AS listed FROM prof p JOIN beers b USING (beer_id)),
sp AS (SELECT listed AS style_id, term, sum(weight) AS weight, count(*) AS n FROM bp
       WHERE listed IN (SELECT style_id FROM styles WHERE style_name <> '') GROUP BY listed, term),
sides AS (SELECT b.beer_id, s.style_id, s.term, coalesce(own.weight, 0) AS mine,
                 CASE WHEN b.listed = s.style_id AND own.weight IS NOT NULL
                      THEN CASE WHEN s.n = 1 THEN 0.0 ELSE s.weight - own.weight END ELSE s.weight END AS theirs
          FROM (SELECT DISTINCT beer_id, listed FROM bp) b CROSS JOIN sp s
          LEFT JOIN bp own ON own.beer_id = b.beer_id AND own.term = s.term),
norms AS (SELECT beer_id, any_value(listed) AS listed, sqrt(sum(weight * weight)) AS norm FROM bp GROUP BY beer_id),
cosines AS (SELECT beer_id, style_id, sum(mine * theirs) / nullif(sqrt(sum(theirs * theirs)), 0) AS part
            FROM sides GROUP BY beer_id, style_id),
best AS (SELECT DISTINCT ON (beer_id) beer_id, style_id, part FROM cosines WHERE part > 0
         ORDER BY beer_id, round(part, 10) DESC, style_id)
SELECT n.beer_id, n.listed AS listed_style_id, best.style_id, styles.style_name, best.part / n.norm AS similarity
FROM norms n LEFT JOIN best USING (beer_id) LEFT JOIN styles ON styles.style_id = best.style_id
"""
