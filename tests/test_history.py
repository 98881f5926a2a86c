"""Page versions, stored daily summaries, near names and new users' factors against plain Python.

All names, pages and ratings are made up for these tests.
"""

import datetime as dt
import random

import numpy as np
from brewlytics.operators.names import nearest_names


def fetch(page, hour, name, stats="RATINGS: 3"):
    return (f"https://ratings.example/beer/x/{page}/", dt.datetime(2016, 3, 1, hour), name, "Stout", "b", "", "c", None, stats, "", None)


PAGES = ("page_url string, fetched_at timestamp, beer_name string, beer_style string, distribution string, brewer_name string, "
         "brewery_location string, commercial_desc string, stats string, reviews string, extra_attrs array<struct<name:string,value:string>>")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names(spark):
    rng = random.Random(7)
    names = ["Old Mill Brewing Company", "ÉTOILE du Nord  Brasserie", "short", "Short ", "", "  ", None]
    for base in ("northern lights brewing company", "étoile du nord brasserie", "harbour ales", "a brewery with a very long name indeed"):
        for _ in range(25):
            name = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(name))
                name[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            names.append("".join(name))
    plain = {i: " ".join((n or "").lower().split()) for i, n in enumerate(names)}
    want = {}
    for i, a in plain.items():
        near = [(edits(a, b), j) for j, b in plain.items() if i != j and a and b and edits(a, b) * 10 <= max(len(a), len(b))]
        if near:
            want[i] = min(near)
    got = nearest_names(spark.createDataFrame(list(enumerate(names)), "id long, name string"), "id", "name").collect()
    assert {r.id: (r.distance, r.match_id) for r in got} == want
    assert all(r.name == names[r.id] and r.match_name == names[r.match_id] for r in got)
