"""Rating-weighted text features over review bodies.

Documents are reviews.  Term statistics are computed on a long table of token
occurrences: ``explode`` feeds a partial hash aggregate in the same stage, so
what crosses the network is one row per distinct (document or key, term), not
one per token.  A user's profile sums ``weight / n_tokens`` per occurrence,
which equals the sum over reviews of weight x term frequency, with no join
between a term-frequency table and the reviews.

Inverse document frequency here is the plain ratio ``N / df`` - no logarithm
and no smoothing - globally or within each user's own reviews.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.functions.text import clean_stop_words, drop_stop_words, lemmatize, raw_tokens


class StopWords:
    """A cleaned stop list.  The lists are written by hand and do not grow with the data."""

    def __init__(self, stop_words: DataFrame):
        self.inline = sorted(r["word"] for r in clean_stop_words(stop_words).collect())

    def strip(self, tokens: Column) -> Column:
        return drop_stop_words(tokens, self.inline)


def tokenize(df: DataFrame, stop: StopWords, text_col: str = "review_content", out: str = "tokens") -> DataFrame:
    """Add ``out``: the text's tokens without stop words, in order, repeats kept."""
    return df.withColumn(out, stop.strip(raw_tokens(F.col(text_col))))


def description_tokens(beers: DataFrame, stop: StopWords) -> DataFrame:
    """Tokens of each beer's description, computed once per beer."""
    return tokenize(beers.select("beer_id", "commercial_desc"), stop, "commercial_desc",
                    "desc_tokens").select("beer_id", "desc_tokens")


def tokenize_reviews(reviews: DataFrame, beers: DataFrame, stop: StopWords) -> DataFrame:
    """Add ``tokens``, ``desc_tokens`` (empty for unknown beers) and ``n_tokens``."""
    tok = tokenize(reviews, stop)
    desc = description_tokens(beers, stop)
    return (tok.join(desc, "beer_id", "left")
            .withColumn("desc_tokens", F.coalesce("desc_tokens", F.array().cast("array<string>")))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def normalize_tokens(reviews: DataFrame, lemma_map: DataFrame, stop: StopWords,
                     text_col: str = "review_content") -> DataFrame:
    """Tokens mapped to lemmas before stop words are removed."""
    lemmas = {r["term"]: r["lemma"] for r in lemma_map.select("term", "lemma").collect()}
    return reviews.withColumn("tokens", stop.strip(lemmatize(raw_tokens(F.col(text_col)), lemmas)))


def occurrences(docs: DataFrame, cols: list[str], tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence, with the document's token count ``_len``."""
    return docs.select(*cols, F.size(tokens_col).alias("_len"), F.explode(tokens_col).alias("term"))


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_counts(tokens: Column) -> Column:
    """The distinct terms of a token list (``term``), each with its occurrences (``n``)."""
    def lengths(ends: Column) -> Column:
        before = lambda i: F.coalesce(F.get(ends, i - 1)["end"], F.lit(0))
        return F.transform(ends, lambda e, i: F.struct(e["term"].alias("term"), (e["end"] - before(i)).alias("n")))

    def runs(ordered: Column) -> Column:
        places = F.transform(ordered, lambda term, i: F.struct(term.alias("term"), (i + 1).alias("end")))
        return _computed_once(F.filter(places, lambda p: ~p["term"].eqNullSafe(F.get(ordered, p["end"]))), lengths)

    return _computed_once(F.sort_array(tokens), runs)


def term_frequency(docs: DataFrame, key: str = "review_id") -> DataFrame:
    """Per document and term: occurrences ``n`` and ``tf = n / document length``.

    Each row is a document of its own and counted by itself, so a task holds the terms of
    one document at a time."""
    counted = docs.select(key, F.size("tokens").alias("_len"), F.explode(term_counts(F.col("tokens"))).alias("_c"))
    return counted.select(key, "_c.term", F.col("_c.n").cast("int").alias("n"), (F.col("_c.n") / F.col("_len")).alias("tf"))


def idf_global(docs: DataFrame) -> DataFrame:
    """``N / df`` per term; N counts every document, with or without tokens."""
    n_docs = docs.count()
    df = (docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.select("term", "df", (F.lit(float(n_docs)) / F.col("df")).alias("idf"))


def idf_by_key(docs: DataFrame, key: str = "user_id") -> DataFrame:
    """``N_key / df_key`` per (key, term) over each key's own documents."""
    n_key = docs.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    df = (docs.select(key, F.explode(F.array_distinct("tokens")).alias("term"))
          .groupBy(key, "term").agg(F.count(F.lit(1)).alias("df")))
    return df.join(n_key, key).select(key, "term", "df", (F.col("_n") / F.col("df")).alias("idf"))


def weighted_profile(docs: DataFrame, key: str, weight_col: str | None = None) -> DataFrame:
    """Per (key, term): sum over the key's documents of weight x tf (weight 1 when None)."""
    cols = [key] + ([weight_col] if weight_col else [])
    w = F.col(weight_col) if weight_col else F.lit(1.0)
    return (occurrences(docs, cols).groupBy(key, "term")
            .agg(F.sum(w / F.col("_len")).alias("weight")))


def times_idf(profile: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """Multiply a profile term by term by an inverse document frequency table."""
    return (profile.join(idf.select(*keys, "idf"), keys, "inner")
            .select(*[c for c in profile.columns if c != "weight"],
                    (F.col("weight") * F.col("idf")).alias("weight")))


def term_polarity(weighted: DataFrame) -> DataFrame:
    """Sum of all keys' term weights: negative terms are disliked, positive liked."""
    return weighted.groupBy("term").agg(F.sum("weight").alias("weight"))


def select_vocabulary(polarity: DataFrame, k: int) -> DataFrame:
    """The ``k`` lowest and ``k`` highest terms (ties by term); side 'low' wins."""
    low = polarity.orderBy(F.col("weight").asc(), F.col("term").asc()).limit(k).withColumn(
        "side", F.lit("low"))
    high = polarity.orderBy(F.col("weight").desc(), F.col("term").asc()).limit(k).withColumn(
        "side", F.lit("high"))
    return (low.unionByName(high).groupBy("term")
            .agg(F.first("weight").alias("weight"), F.max("side").alias("side")))


def extremes(polarity: DataFrame, k: int = 20) -> DataFrame:
    """Ranked lowest ('hated') and highest ('loved') ``k`` terms."""
    hated = (polarity.orderBy(F.col("weight").asc(), F.col("term").asc()).limit(k)
             .withColumn("side", F.lit("hated")))
    loved = (polarity.orderBy(F.col("weight").desc(), F.col("term").asc()).limit(k)
             .withColumn("side", F.lit("loved")))
    out = hated.unionByName(loved)
    # At most 2k rows: numbering them in one window partition per side is bounded.
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "hated", F.col("weight")).otherwise(-F.col("weight")), "term")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def vocabulary_counts(docs: DataFrame, vocabulary: DataFrame, key: str = "beer_id") -> DataFrame:
    """Occurrences of vocabulary terms per key; absent terms give no row.

    The vocabulary holds at most 2k terms, so it is broadcast."""
    return (docs.select(key, F.explode("tokens").alias("term"))
            .join(F.broadcast(vocabulary.select("term")), "term", "left_semi")
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("n")))


def drop_empty_tokens(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Keep only documents with at least one token (an opt-in filter: the text
    models keep token-less documents, which count in document totals)."""
    return docs.filter(F.size(tokens_col) > 0)
