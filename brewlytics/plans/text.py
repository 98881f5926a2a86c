"""Text feature jobs: tokens, term frequencies, ratio IDF, rating-weighted term
profiles, term polarity and the vocabulary the text models use.

The training documents are the training rows of the reproducible split.  The
per-user z-score that weights a review comes from one grouped aggregate joined
back on the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators import normalize
from brewlytics.operators import text_features as T
from brewlytics.operators.clean import clean_reviews
from brewlytics.plans.common import CLEAN_SQL, SPLIT_SQL, active_split, clean
from brewlytics.plans.splits import zscore_table
from brewlytics.session import materialize, run_folder
from brewlytics.sources.tables import Warehouse

VOCABULARY_K = 500
NAIVE_BAYES_VOCABULARY_K = 400
#: Sub-scores of a review.
ASPECTS = ("aroma", "appearance", "taste", "palate", "overall")


def stop_words(spark: SparkSession, data_dir: str) -> T.StopWords:
    return T.StopWords(Warehouse(spark, data_dir).stop_words)


def weighted_docs(split: DataFrame, stop: T.StopWords) -> DataFrame:
    """Training rows of a split with tokens and the per-user score z-score."""
    train = split.filter(F.col("is_train")).select("review_id", "user_id", "beer_id", "score",
                                                   "review_content")
    return normalize.zscore_by_key(T.tokenize(train, stop).drop("review_content"), "user_id", "score", "z")


def polarity_of(docs: DataFrame) -> DataFrame:
    """Term polarity: user profiles times each user's own IDF, summed over users."""
    profile = T.weighted_profile(docs, "user_id", "z")
    weighted = T.times_idf(profile, T.idf_by_key(docs, "user_id"), ["user_id", "term"])
    return T.term_polarity(weighted)


def vocabulary_of(docs: DataFrame, k: int) -> DataFrame:
    """Both tails of the polarity table; the table is materialised once since
    each tail is a separate top-k over it."""
    return T.select_vocabulary(materialize(polarity_of(docs)), k)


class TextInputs:
    """Training documents of the active-user split, built lazily once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.stop = stop_words(spark, data_dir)
        self.docs = materialize(weighted_docs(active_split(spark, data_dir), self.stop))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each clean review and of its beer's description."""
    w = Warehouse(spark, data_dir)
    return T.tokenize_reviews(clean_reviews(w.reviews), w.beers, stop_words(spark, data_dir)).select(
        "review_id", "tokens", "desc_tokens", "n_tokens")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens mapped to base forms before stop-word removal."""
    w = Warehouse(spark, data_dir)
    return T.normalize_tokens(clean_reviews(w.reviews), w.lemma_map,
                              stop_words(spark, data_dir)).select("review_id", "tokens")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total review and description tokens (a description counts once per review)."""
    return tokenize_reviews(spark, data_dir).agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("review_tokens"),
        F.coalesce(F.sum(F.size("desc_tokens")), F.lit(0)).cast("bigint").alias("description_tokens"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of every term in every clean review."""
    docs = T.tokenize(clean(spark, data_dir).select("review_id", "review_content"),
                      stop_words(spark, data_dir))
    return T.term_frequency(docs)


def idf_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio IDF of each term over the training reviews."""
    return T.idf_global(TextInputs(spark, data_dir).docs)


def idf_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio IDF of each term within each user's training reviews."""
    return T.idf_by_key(TextInputs(spark, data_dir).docs, "user_id")


def user_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over a user's training reviews of score z-score x term frequency."""
    return T.weighted_profile(TextInputs(spark, data_dir).docs, "user_id", "z")


def item_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of term frequencies over each beer's training reviews."""
    return T.weighted_profile(TextInputs(spark, data_dir).docs, "beer_id")


def weighted_tfidf_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """User term profile times the user's own IDF."""
    docs = TextInputs(spark, data_dir).docs
    return T.times_idf(T.weighted_profile(docs, "user_id", "z"), T.idf_by_key(docs, "user_id"),
                       ["user_id", "term"])


def weighted_tfidf_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """User term profile times the global IDF."""
    docs = TextInputs(spark, data_dir).docs
    return T.times_idf(T.weighted_profile(docs, "user_id", "z"), T.idf_global(docs), ["term"])


def term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all users' weighted term profiles."""
    return polarity_of(TextInputs(spark, data_dir).docs)


def aspect_term_polarity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Terms that go with high and low marks for each aspect of a beer.

    All aspects share one pass over the tokens.  Writes each user's term weights, a
    column for each aspect, and returns their sums over the users."""
    train = (active_split(spark, data_dir).filter(F.col("is_train"))
             .select("review_id", "user_id", "review_content", *ASPECTS))
    tokens = T.tokenize(train, stop_words(spark, data_dir)).drop("review_content")
    docs = materialize(normalize.zscores(tokens, "user_id", ASPECTS, tuple(f"z_{a}" for a in ASPECTS)))
    sums = (T.occurrences(docs, ["user_id", *(f"z_{a}" for a in ASPECTS)]).groupBy("user_id", "term")
            .agg(*(F.sum(F.col(f"z_{a}") / F.col("_len")).alias(a) for a in ASPECTS)))
    weights = sums.join(T.idf_by_key(docs, "user_id"), ["user_id", "term"]).select(
        "user_id", "term", *((F.col(a) * F.col("idf")).alias(a) for a in ASPECTS))
    out_dir = out_dir or run_folder(spark, "aspect_profiles")
    weights.write.parquet(out_dir)
    return (spark.read.parquet(out_dir).groupBy("term").agg(*(F.sum(a).alias(a) for a in ASPECTS))
            .unpivot(["term"], list(ASPECTS), "aspect", "weight").filter("weight is not null")
            .select("aspect", "term", "weight"))


def select_vocabulary(spark: SparkSession, data_dir: str, k: int = VOCABULARY_K) -> DataFrame:
    """The k most disliked and k most liked terms."""
    return vocabulary_of(TextInputs(spark, data_dir).docs, k).select("term", "weight", "side")


def loved_hated_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most disliked and most liked terms with the vocabulary size."""
    pol = materialize(polarity_of(TextInputs(spark, data_dir).docs))
    n_terms = pol.count()
    return T.extremes(pol, k).select("side", "rank", "term", "weight",
                                     F.lit(n_terms).cast("bigint").alias("n_terms"))


def extract_rating_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = NAIVE_BAYES_VOCABULARY_K) -> DataFrame:
    """Write the polar vocabulary as 'term,weight' lines in ascending weight, then term."""
    out_dir = out_dir or run_folder(spark, "features")
    vocab = vocabulary_of(TextInputs(spark, data_dir).docs, k)
    # At most 2k rows: one ordered file.
    (vocab.orderBy("weight", "term").coalesce(1)
     .select(F.concat_ws(",", "term", F.col("weight").cast("string")).alias("value"))
     .write.text(out_dir))
    return read_features(spark, out_dir).join(vocab.select("term", "side"), "term")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a 'term,weight' feature file; the line order is the rank."""
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", r"^(.*),([^,]*)$", 1).alias("term"),
                        F.regexp_extract("value", r"^(.*),([^,]*)$", 2).cast("double").alias("weight"))


def item_term_counts(spark: SparkSession, data_dir: str, k: int = NAIVE_BAYES_VOCABULARY_K) -> DataFrame:
    """Occurrences of each vocabulary term over each beer's training reviews."""
    docs = TextInputs(spark, data_dir).docs
    return T.vocabulary_counts(docs, vocabulary_of(docs, k), "beer_id")


def extreme_length_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reviews with the most and the fewest tokens (ties: smallest id)."""
    tok = tokenize_reviews(spark, data_dir).select("review_id", "n_tokens")
    longest = tok.orderBy(F.col("n_tokens").desc(), "review_id").limit(1).withColumn(
        "which", F.lit("longest"))
    shortest = tok.orderBy(F.col("n_tokens").asc(), "review_id").limit(1).withColumn(
        "which", F.lit("shortest"))
    return longest.unionByName(shortest).select("which", "review_id", "n_tokens")


def extreme_length_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewed beers whose descriptions have the most and the fewest tokens (ties: smallest id)."""
    w = Warehouse(spark, data_dir)
    beers = w.beers.join(clean_reviews(w.reviews).select("beer_id"), "beer_id", "left_semi").select(
        "beer_id", "commercial_desc")
    sizes = materialize(T.description_tokens(beers, T.StopWords(w.stop_words)).select(
        "beer_id", F.size("desc_tokens").alias("n_tokens")))
    ends = [(sizes.orderBy(order, "beer_id").limit(1), which)
            for order, which in ((F.desc("n_tokens"), "longest"), (F.asc("n_tokens"), "shortest"))]
    longest, shortest = (row.select(F.lit(which).alias("which"), "beer_id", "n_tokens") for row, which in ends)
    return longest.unionByName(shortest)


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins, from minimum to maximum, of the overall mark's z-scores and of the terms' idf."""
    values = materialize(
        zscore_table(spark, data_dir).select(F.lit("overall_z").alias("feature"), F.col("z_overall").alias("value"))
        .unionByName(idf_global(spark, data_dir).select(F.lit("idf").alias("feature"), F.col("idf").alias("value")))
        .filter("value is not null"))
    edges = values.groupBy("feature").agg(F.min("value").alias("lo"), ((F.max("value") - F.min("value")) / bins).alias("width"))
    place = F.when(F.col("width") > 0, F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1).otherwise(1)
    counts = (values.join(edges, "feature").groupBy("feature", F.greatest(F.lit(1), F.least(F.lit(bins), place)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.explode(
        F.array(F.lit("overall_z"), F.lit("idf"))).alias("feature"))
    return (grid.join(edges, "feature", "left").join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"), F.coalesce("n", F.lit(0)).alias("n")))


# Reference SQL.  Tokens: ASCII lower-case, split on non-word runs, drop empty
# pieces and stop words.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_STOP_SQL = """
stop AS (SELECT list(DISTINCT w) AS ws FROM (
  SELECT lower(trim(regexp_replace(word, '^\ufeff', ''))) AS w FROM stop_words) WHERE w <> '')"""


def _tokens_sql(col: str) -> str:
    return (f"list_filter(regexp_split_to_array(translate(coalesce({col}, ''), '{_UPPER}', '{_LOWER}'), "
            f"'[^A-Za-z0-9_]+'), lambda x: x <> '' AND NOT list_contains(stop.ws, x))")


TOKENIZE_REVIEWS_SQL = "WITH " + CLEAN_SQL + "," + _STOP_SQL + f"""
SELECT c.review_id, {_tokens_sql('c.review_content')} AS tokens,
       CASE WHEN b.beer_id IS NULL THEN []::VARCHAR[] ELSE {_tokens_sql('b.commercial_desc')} END
         AS desc_tokens,
       CAST(len({_tokens_sql('c.review_content')}) AS INTEGER) AS n_tokens
FROM clean c LEFT JOIN beers b USING (beer_id) CROSS JOIN stop
"""

TOKEN_TOTALS_SQL = "WITH t AS (" + TOKENIZE_REVIEWS_SQL + """)
SELECT CAST(coalesce(sum(n_tokens), 0) AS BIGINT) AS review_tokens,
       CAST(coalesce(sum(len(desc_tokens)), 0) AS BIGINT) AS description_tokens FROM t
"""

EXTREME_LENGTH_RECORDS_SQL = "WITH t AS (" + TOKENIZE_REVIEWS_SQL + """)
(SELECT 'longest' AS which, review_id, n_tokens FROM t ORDER BY n_tokens DESC, review_id LIMIT 1)
UNION ALL
(SELECT 'shortest', review_id, n_tokens FROM t ORDER BY n_tokens, review_id LIMIT 1)
"""

NORMALIZE_TOKENS_SQL = "WITH " + CLEAN_SQL + "," + _STOP_SQL + f""",
lem AS (SELECT map(list(term), list(lemma)) AS m FROM lemma_map),
raw AS (SELECT review_id, list_filter(regexp_split_to_array(
          translate(review_content, '{_UPPER}', '{_LOWER}'), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS p
        FROM clean)
SELECT review_id, list_filter(list_transform(p, lambda x: coalesce(lem.m[x], x)),
                              lambda x: NOT list_contains(stop.ws, x)) AS tokens
FROM raw CROSS JOIN lem CROSS JOIN stop
"""

_DOCS_SQL = "WITH " + CLEAN_SQL + "," + _STOP_SQL + f""",
tf_docs AS (SELECT review_id, {_tokens_sql('review_content')} AS tokens FROM clean, stop),
occ AS (SELECT review_id, len(tokens) AS l, unnest(tokens) AS term FROM tf_docs)
"""

TERM_FREQUENCY_SQL = _DOCS_SQL + """
SELECT review_id, term, CAST(count(*) AS INTEGER) AS n, count(*) / any_value(l) AS tf
FROM occ GROUP BY review_id, term
"""

def train_docs_sql(split_sql: str) -> str:
    """Training documents, z-weights, IDFs, profiles and polarity over the rows of
    the ``split`` CTE defined by ``split_sql``."""
    return "WITH " + split_sql + "," + _STOP_SQL + f""",
tr AS (SELECT review_id, user_id, beer_id, score, {_tokens_sql('review_content')} AS tokens
       FROM split, stop WHERE is_train),
st AS (SELECT user_id, avg(score) AS m, stddev_pop(score) AS sd, min(score) AS lo,
              max(score) AS hi FROM tr GROUP BY user_id),
docs AS (SELECT tr.*, CASE WHEN lo = hi OR sd = 0 THEN 0.0 ELSE (score - m) / sd END AS z
         FROM tr JOIN st USING (user_id)),
occ AS (SELECT review_id, user_id, beer_id, z, len(tokens) AS l, unnest(tokens) AS term FROM docs),
idfu AS (SELECT d.user_id, d.term, count(*) AS df,
                any_value(n.n) / count(*) AS idf
         FROM (SELECT DISTINCT review_id, user_id, unnest(tokens) AS term FROM docs) d
         JOIN (SELECT user_id, count(*) AS n FROM docs GROUP BY user_id) n USING (user_id)
         GROUP BY d.user_id, d.term),
idfg AS (SELECT term, count(*) AS df, (SELECT count(*) FROM docs) / count(*) AS idf
         FROM (SELECT DISTINCT review_id, unnest(tokens) AS term FROM docs) GROUP BY term),
utp AS (SELECT user_id, term, sum(z / l) AS weight FROM occ GROUP BY user_id, term),
itp AS (SELECT beer_id, term, sum(1.0 / l) AS weight FROM occ GROUP BY beer_id, term),
wbk AS (SELECT user_id, term, weight * idf AS weight FROM utp JOIN idfu USING (user_id, term)),
pol AS (SELECT term, sum(weight) AS weight FROM wbk GROUP BY term)
"""


_TRAIN_DOCS_SQL = train_docs_sql(SPLIT_SQL)

IDF_GLOBAL_SQL = _TRAIN_DOCS_SQL + "SELECT term, df, idf FROM idfg"
IDF_BY_KEY_SQL = _TRAIN_DOCS_SQL + "SELECT user_id, term, df, idf FROM idfu"
USER_TERM_PROFILE_SQL = _TRAIN_DOCS_SQL + "SELECT user_id, term, weight FROM utp"
ITEM_TERM_PROFILE_SQL = _TRAIN_DOCS_SQL + "SELECT beer_id, term, weight FROM itp"
WEIGHTED_TFIDF_BY_KEY_SQL = _TRAIN_DOCS_SQL + "SELECT user_id, term, weight FROM wbk"
WEIGHTED_TFIDF_GLOBAL_SQL = _TRAIN_DOCS_SQL + """
SELECT user_id, term, weight * idf AS weight FROM utp JOIN idfg USING (term)"""
TERM_POLARITY_SQL = _TRAIN_DOCS_SQL + "SELECT term, weight FROM pol"


def _vocabulary_sql(k: int) -> str:
    return f""",
lo AS (SELECT term, weight FROM pol ORDER BY weight, term LIMIT {k}),
hi AS (SELECT term, weight FROM pol ORDER BY weight DESC, term LIMIT {k}),
vocab AS (SELECT term, any_value(weight) AS weight, max(side) AS side FROM (
  SELECT *, 'low' AS side FROM lo UNION ALL SELECT *, 'high' FROM hi) GROUP BY term)
"""


SELECT_VOCABULARY_SQL = _TRAIN_DOCS_SQL + _vocabulary_sql(VOCABULARY_K) + \
    "SELECT term, weight, side FROM vocab"
EXTRACT_RATING_FEATURES_SQL = _TRAIN_DOCS_SQL + _vocabulary_sql(NAIVE_BAYES_VOCABULARY_K) + \
    "SELECT term, weight, side FROM vocab"
ITEM_TERM_COUNTS_SQL = _TRAIN_DOCS_SQL + _vocabulary_sql(NAIVE_BAYES_VOCABULARY_K) + """
SELECT beer_id, term, count(*) AS n FROM occ WHERE term IN (SELECT term FROM vocab)
GROUP BY beer_id, term
"""

LOVED_HATED_TERMS_SQL = _TRAIN_DOCS_SQL + """
(SELECT 'hated' AS side, CAST(row_number() OVER (ORDER BY weight, term) AS INTEGER) AS rank, term,
        weight, (SELECT count(*) FROM pol) AS n_terms FROM pol ORDER BY weight, term LIMIT 20)
UNION ALL
(SELECT 'loved', CAST(row_number() OVER (ORDER BY weight DESC, term) AS INTEGER), term, weight,
        (SELECT count(*) FROM pol) FROM pol ORDER BY weight DESC, term LIMIT 20)
"""

EXTREME_LENGTH_DESCRIPTIONS_SQL = "WITH " + CLEAN_SQL + "," + _STOP_SQL + f""",
t AS (SELECT beer_id, CAST(len({_tokens_sql('commercial_desc')}) AS INTEGER) AS n_tokens
      FROM beers CROSS JOIN stop WHERE beer_id IN (SELECT beer_id FROM clean))
(SELECT 'longest' AS which, beer_id, n_tokens FROM t ORDER BY n_tokens DESC, beer_id LIMIT 1)
UNION ALL
(SELECT 'shortest', beer_id, n_tokens FROM t ORDER BY n_tokens, beer_id LIMIT 1)
"""


def _aspect_sql(aspect: str) -> str:
    return f"""
SELECT '{aspect}' AS aspect, term, sum(w * idf) AS weight
FROM (SELECT user_id, term, sum(z / l) AS w
      FROM (SELECT t.user_id, len(t.tokens) AS l, unnest(t.tokens) AS term,
                   CASE WHEN lo = hi OR sd = 0 THEN 0.0 ELSE (s.{aspect} - m) / sd END AS z
            FROM tr t JOIN split s USING (review_id)
            JOIN (SELECT user_id, avg({aspect}) AS m, stddev_pop({aspect}) AS sd, min({aspect}) AS lo, max({aspect}) AS hi
                  FROM split WHERE is_train GROUP BY user_id) a ON a.user_id = t.user_id
            WHERE s.{aspect} IS NOT NULL) GROUP BY user_id, term)
JOIN idfu USING (user_id, term) GROUP BY term"""


ASPECT_TERM_POLARITY_SQL = _TRAIN_DOCS_SQL + " UNION ALL ".join(map(_aspect_sql, ASPECTS))
