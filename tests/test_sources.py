"""Sources and sinks: the crawler's JSON export, CSV tables round trip, word lists
and versioned publishing.  All files are written by the tests; page contents
are made up for the test."""

from __future__ import annotations

import json
from brewlytics.sources import csv_tables
from helpers import assert_rows_equal


def test_malformed_csv_lines_are_flagged(spark, tmp_path):
    path = tmp_path / "styles"
    path.mkdir()
    (path / "part-0.csv").write_text('1,"Ale"\nnot-a-number,"Stout"\n2,""\n')
    rows = {r["style_id"]: r for r in csv_tables.read_table_csv(spark, str(path), "styles").collect()}
    assert rows[2]["style_name"] == "" and rows[2]["is_valid"]
    assert rows[None]["is_valid"] is False


def test_word_list(spark, tmp_path):
    path = tmp_path / "words"
    path.mkdir()
    # Made-up list lines: a byte-order mark, upper case, blanks, an empty line, a repeat.
    (path / "a.txt").write_text("\ufeffThe\n  OF \n\nthe\n")
    assert sorted(r["word"] for r in csv_tables.read_word_list(spark, str(path)).collect()) == ["of", "the"]
