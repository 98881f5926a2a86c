"""Comparison of result rows with reference rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("reviews", "beers", "breweries", "reviewers", "styles", "distributions", "stop_words",
          "lemma_map", "crawl_pages", "review_lines", "score_requests")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_rows_equal(got, ref, tol=1e-6):
    got = sorted((tuple(norm(v) for v in r) for r in got), key=_key)
    ref = sorted((tuple(norm(v) for v in r) for r in ref), key=_key)
    assert len(got) == len(ref), f"{len(got)} rows != {len(ref)}"
    for a, b in zip(got, ref):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con
