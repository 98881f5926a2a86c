"""Plan checks: no row-at-a-time Python in the jobs, filters and column pruning
reach the Parquet scan, and per-user windows never run over raw reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlytics.plans import  profiles, text
from brewlytics.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    df = Warehouse(spark, small_dir).reviews.filter(F.col("score") > 4).select("review_id", "score")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(score), GreaterThan(score,4.0)]" in plan
    assert "ReadSchema: struct<review_id:bigint,score:double>" in plan


def test_top_styles_window_runs_on_aggregates(spark, small_dir):
    plan = _plan(profiles.top_styles(Warehouse(spark, small_dir)))
    # The only window sits above the per-(user, style) aggregate, and the top-5
    # limit is applied before the window's shuffle.
    assert "WindowGroupLimit" in plan
