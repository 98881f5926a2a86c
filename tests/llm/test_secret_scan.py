"""The scan of whole tables for secrets against plain patterns, and texts with very many parts.  All keys are made up."""

import hashlib
import os
import re

import pytest

from brewlytics.llm import toxicity
from brewlytics.llm.secrets import find_secrets, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
TEXTS = ["token=abcdef token = 'x' apiKey:\"zz.zz.zz\"", "AKIA" + "Q7" * 8 + " aB3xY7Zk9pLmQ2wErT5yUi8oPa1sDf4g", "é secret=" + "0f" * 12 + " " + "ab" * 12, None, ""]


def test_scan(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in scan_secrets(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(t or "" for t in TEXTS):
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]{24,}", text)]
        listed = [name for _, _, name in sorted(spans)]
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in got[doc_id].spans.split(",") if s and "part" not in s] == listed
    assert got[1].spans.endswith("key_part:21:53")


def test_many_parts_in_one_text(spark):
    text = (TEXTS[1] + " ") * 30_000
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.access) == len(row.key_part) == 30_000 and row.access[-1].end == len(text) - 34


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (7, 0)]])
def test_toxicity_without_labels_of_both_kinds(spark, labels):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "x " * 100)], "doc_id long, text string")
    network = toxicity.fit_network(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.toxicity for r in toxicity.toxicity_scores(docs, network).collect()}
    assert len(scores) == 1 and scores.pop() < toxicity.LIMIT


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a kind word"), (2, "a rude word")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: os.getpid())
    assert toxicity.fit_network(docs, labels) != os.getpid()
