"""Histograms of derived features against counts taken in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from brewlytics.plans import splits, text


def test_feature_histograms_hold_every_value(spark, small_dir):
    values = {"overall_z": [r["z_overall"] for r in splits.zscore_by_key(spark, small_dir).collect() if r["z_overall"] is not None],
              "idf": [r["idf"] for r in text.idf_global(spark, small_dir).collect()]}
    rows = text.feature_histograms(spark, small_dir).collect()
    assert Counter(r["feature"] for r in rows) == {"overall_z": 50, "idf": 50}
    for feature, own in values.items():
        bins = sorted((r["bin"], r["bin_lo"], r["bin_hi"], r["n"]) for r in rows if r["feature"] == feature)
        assert sum(b[3] for b in bins) == len(own)
        assert (bins[0][1], bins[-1][2]) == pytest.approx((min(own), max(own)))
        for _, lo, hi, n in bins[:-1]:
            assert sum(lo + 1e-9 < v < hi - 1e-9 for v in own) <= n <= sum(lo - 1e-9 <= v <= hi + 1e-9 for v in own)
