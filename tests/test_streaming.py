"""Streaming jobs over landing folders built by the tests, stopped and restarted.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from brewlytics.streaming import jobs
from helpers import assert_rows_equal


def _review(rid, beer, user, day, score=3.0, text="ok"):
    return (rid, beer, score, 6.0, 3.0, 6.0, 3.0, 12.0, user, "Town", day, text)


def test_crawl_latest_ignores_older_fetches(spark, tmp_path):
    landing, out, ck = (str(tmp_path / x) for x in ("landing", "out", "ck"))
    t1, t2 = dt.datetime(2016, 4, 1), dt.datetime(2016, 5, 1)

    def page(url, ts, name):
        return (url, ts, name, None, None, None, None, None, "RATINGS: 1", "", [])

    spark.createDataFrame([page("u1", t2, "new")], jobs.CRAWL_SCHEMA).write.parquet(f"{landing}/a")
    jobs.stream_crawl_latest(spark, f"{landing}/*", out, ck)
    spark.createDataFrame([page("u1", t1, "old"), page("u1", t2, "new"), page("u2", t1, "x")],
                          jobs.CRAWL_SCHEMA).write.parquet(f"{landing}/b")
    got = {r["page_url"]: (r["beer_name"], r["n_fetches"])
           for r in jobs.stream_crawl_latest(spark, f"{landing}/*", out, ck).collect()}
    assert got == {"u1": ("new", 2), "u2": ("x", 1)}
