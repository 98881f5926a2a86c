"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlytics.operators.clean import clean_reviews
from brewlytics.plans import reviews
from brewlytics.sources.tables import Warehouse


def _clean_styles(spark, data_dir):
    w = Warehouse(spark, data_dir)
    return clean_reviews(w.reviews).join(w.beers.select("beer_id", "style_id"), "beer_id")


def test_distinct_reviewers_within_five_percent(spark, mid_dir):
    exact = {r["style_id"]: r["n"] for r in _clean_styles(spark, mid_dir).groupBy("style_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["style_id"]: r["n_users_approx"] for r in
              reviews.approx_reviewers_per_style(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, mid_dir):
    scores = {}
    for r in _clean_styles(spark, mid_dir).select("style_id", "score").collect():
        scores.setdefault(r["style_id"], []).append(r["score"])
    for r in reviews.approx_score_quantiles(spark, mid_dir).collect():
        vals = scores[r["style_id"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n
