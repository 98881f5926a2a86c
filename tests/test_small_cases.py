"""Small hand-checked cases for the operators, on rows built by the tests."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brewlytics.functions.hashing import md5_bucket
from brewlytics.operators import  normalize
from brewlytics.operators import text_features as T
from brewlytics.operators.profiles import category_profile, profile_with_fallback, top_categories
from brewlytics.operators.split import cap_per_key
from brewlytics.functions.text import raw_tokens


def test_split_hash_value(spark):
    df = spark.createDataFrame([(1, 2)], "user_id long, beer_id long")
    assert df.select(md5_bucket("split", 42, "user_id", "beer_id")).first()[0] == 958662179


def _stop(spark, words):
    return T.StopWords(spark.createDataFrame([(w, "general") for w in words], "word string, list_name string"))


def test_tokenizer(spark):
    df = spark.createDataFrame([(1, "Kölsch isn't top_10, 5.5%")], "review_id long, review_content string")
    assert T.tokenize(df, _stop(spark, [])).first()["tokens"] == ["k", "lsch", "isn", "t", "top_10", "5", "5"]


def test_stop_words_are_cleaned(spark):
    # Raw list lines made up for the test: a byte-order mark, upper case, blanks, an empty line.
    stop = _stop(spark, ["\ufeffThe", "  OF ", "", "it"])
    assert sorted(stop.inline) == ["it", "of", "the"]


def test_term_frequency_sentence(spark):
    text = "Amber foam over a dark malt base, and the foam stays"
    df = spark.createDataFrame([(1, text)], "review_id long, review_content string")
    tf = T.term_frequency(T.tokenize(df, _stop(spark, ["over", "a", "and", "the"])))
    rows = {r["term"]: r["tf"] for r in tf.collect()}
    assert rows == pytest.approx({"foam": 2 / 7} | {t: 1 / 7 for t in ("amber", "dark", "malt", "base", "stays")})


def test_terms_are_counted_within_each_document(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "b"]), (2, []), (3, ["a"]), (None, ["c", "a", "c"])], "review_id long, tokens array<string>")
    tf = T.term_frequency(docs)
    assert {(r["review_id"], r["term"], r["n"]) for r in tf.collect()} == {
        (1, "a", 1), (1, "b", 3), (3, "a", 1), (None, "a", 1), (None, "c", 2)}
    # no task gathers the terms of many documents
    assert "Aggregate" not in tf._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tiny_docs(spark):
    rows = [(1, "u1", 1, 4.0, "hop hop malt"), (2, "u1", 2, 2.0, "malt water"), (3, "u2", 1, 3.0, "hop")]
    df = spark.createDataFrame(rows, "review_id long, user_id string, beer_id long, score double, review_content string")
    return normalize.zscore_by_key(T.tokenize(df, _stop(spark, [])), "user_id", "score", "z")


def test_zscores(tiny_docs):
    assert sorted(r["z"] for r in tiny_docs.collect()) == [-1.0, 0.0, 1.0]


def _u1(df):
    return {r["term"]: r["weight"] for r in df.filter(F.col("user_id") == "u1").collect()}


def test_term_weights(tiny_docs):
    idf = {r["term"]: r["idf"] for r in T.idf_global(tiny_docs).collect()}
    assert idf == pytest.approx({"hop": 1.5, "malt": 1.5, "water": 3.0})
    by_key = {r["term"]: r["idf"] for r in T.idf_by_key(tiny_docs).filter("user_id = 'u1'").collect()}
    assert by_key == pytest.approx({"hop": 2.0, "malt": 1.0, "water": 2.0})
    prof = T.weighted_profile(tiny_docs, "user_id", "z")
    assert _u1(prof) == pytest.approx({"hop": 2 / 3, "malt": -1 / 6, "water": -1 / 2})
    by_key_w = T.times_idf(prof, T.idf_by_key(tiny_docs), ["user_id", "term"])
    assert _u1(by_key_w) == pytest.approx({"hop": 4 / 3, "malt": -1 / 6, "water": -1.0})
    glob_w = T.times_idf(prof, T.idf_global(tiny_docs), ["term"])
    assert _u1(glob_w) == pytest.approx({"hop": 1.0, "malt": -1 / 4, "water": -3 / 2})


def test_profiles_and_top(spark):
    rows = [("u1", "A", 4.0), ("u1", "A", 4.0), ("u1", "B", 4.0), ("u1", "C", 3.0), ("u2", "D", 2.0)]
    df = spark.createDataFrame(rows, "user_id string, style_id string, score double")
    names = spark.createDataFrame([(s, s) for s in "ABCDE"], "style_id string, style_name string")
    top = top_categories(category_profile(df, "style_id"), names, "style_id", "style_name")
    u1 = [(r["style_id"], r["avg_score"], r["share"]) for r in top.filter("user_id = 'u1'").orderBy("rank").collect()]
    assert u1 == [("A", 4.0, 0.5), ("B", 4.0, 0.25), ("C", 3.0, 0.25)]
    req = spark.createDataFrame([("u1", "D"), ("u1", "E")], "user_id string, style_id string")
    fb = {r["style_id"]: (r["avg_score"], r["share"]) for r in profile_with_fallback(df, req, "style_id").collect()}
    assert fb == {"D": (2.0, 0.0), "E": (0.0, 0.0)}


def test_cap_per_key(spark):
    rows = [(u, u * 100 + i, i, 3.0) for u, n in ((1, 10), (2, 11)) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, review_id long, beer_id long, score double")
    kept = {r["user_id"]: r["n"] for r in cap_per_key(df, 10).groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert kept == {1: 10, 2: 10}
    dropped = {r["user_id"]: r["n"] for r in
               cap_per_key(df, 10, overflow="drop").groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert dropped == {1: 10}


def test_documents_without_tokens_can_be_dropped(spark):
    docs = T.tokenize(spark.createDataFrame([(1, "the hops"), (2, "the"), (3, "")], "id long, body string"), _stop(spark, ["the"]), "body")
    assert [r["id"] for r in T.drop_empty_tokens(docs).collect()] == [1]
