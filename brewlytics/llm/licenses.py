"""License notices in texts, found by an index of their words and confirmed by alignment.

The word triples of each long template are winnowed: of every few neighbours the lowest
hash is kept.  A short template is found by single words, so many that a notice cannot
lack them all.  An inverted index from both to templates picks candidates and the
diagonals on which they may lie.  A banded alignment of template and text around the
diagonal then gives the matched part of the template and its span in the text.  Where
templates match the same words, as those of two versions do, the best one counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.llm.license_texts import TEMPLATES
from brewlytics.llm.shingles import WordHashes, mix

GRAM, NEIGHBOURS = 3, 2
#: Words by which an alignment may leave its diagonal: so many, and one more for each so many words of the template.
BAND, BAND_STEP = 4, 16
#: Templates with fewer words are found by single words.
SHORT = 20
#: Least part of a template's words that must match.
COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_codes(words: list[str], hashes: WordHashes) -> np.ndarray:
    return np.fromiter((hashes[w.encode()] for w in words), np.uint64, len(words))


def fingerprints(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of the word triples and the places where they begin."""
    if len(codes) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, int)
    grams = mix(sum(codes[i:len(codes) - GRAM + 1 + i] * _STEPS[i] for i in range(GRAM)))
    if len(grams) < NEIGHBOURS:
        return grams, np.arange(len(grams))
    lowest = np.lib.stride_tricks.sliding_window_view(grams, NEIGHBOURS).argmin(axis=1)
    places = np.unique(lowest + np.arange(len(lowest)))
    return grams[places], places


class Templates:
    """The words of all templates and the index by which texts find them."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.words = [WORD.findall(text.lower()) for texts in templates.values() for text in texts]
        self.codes = [word_codes(words, WordHashes()) for words in self.words]
        self.index = defaultdict(list)
        for number, (words, codes) in enumerate(zip(self.words, self.codes)):
            if len(words) < SHORT:
                # one word more than a notice may lack; long words are rare in other texts
                places = sorted(range(len(words)), key=lambda i: -len(words[i]))[:len(words) - least_words(words) + 1]
                values = codes[places]
            else:
                values, places = fingerprints(codes)
            for value, place in zip(values, places):
                self.index[int(value)].append((number, int(place)))
        self.known = np.sort(np.fromiter(self.index, np.uint64, len(self.index)))

    def diagonals(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """Templates that a text may hold, and where their first word would stand."""
        found = set()
        for values, places in ((codes, np.arange(len(codes))), fingerprints(codes)):
            near = self.known[np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)]
            for at in np.flatnonzero(near == values):
                found.update((number, int(places[at]) - place) for number, place in self.index[int(values[at])])
        return found

    def words_near(self, number: int, codes: np.ndarray, start: int) -> int:
        """How many of the template's words stand near their places, in any order: no alignment has more."""
        wanted, band = self.codes[number], band_of(self.words[number])
        low, high = start - band, start + len(wanted) + band
        part = np.pad(codes[max(low, 0):max(high, 0)], (max(-low, 0), max(high - max(len(codes), low), 0)))[:high - low]
        near = np.lib.stride_tricks.sliding_window_view(part, len(wanted))
        return int((near == wanted).any(axis=0).sum())


def least_words(template: list[str]) -> int:
    """Words of the template that a notice must have."""
    return math.ceil(COVERAGE * len(template))


def band_of(template: list[str]) -> int:
    return BAND + len(template) // BAND_STEP


def align(template: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """Longest common subsequence near a diagonal: matched words, first and last place in ``words``.

    ``start`` is where the template's first word would stand."""
    best, band = {0: (0, -1, -1)}, band_of(template)
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(start + i - band, 0), min(start + i + band + 1, len(words))):
            offset = j - start - i
            options = [best.get(offset + 1, (0, -1, -1)), row.get(offset - 1, (0, -1, -1))]
            if words[j] == wanted:
                matched, first, _ = best.get(offset, (0, -1, -1))
                options.append((matched + 1, first if matched else j, j))
            row[offset] = max(options, key=lambda o: (o[0], -o[2]))
        best = row or best
    return max(best.values(), key=lambda o: (o[0], -o[2]))


def find_notices(text: str | None, templates: Templates, hashes: WordHashes) -> list[tuple[str, float, int, int]]:
    """License, matched part, start and end (code points, end exclusive) of every notice, by start."""
    words = WORD.findall((text or "").lower())
    codes = word_codes(words, hashes)
    # best first, by the words that may match until the alignment tells how many do
    found, queue = [], []
    for number, start in templates.diagonals(codes):
        near, size = templates.words_near(number, codes, start), len(templates.words[number])
        if near >= least_words(templates.words[number]):
            queue.append((size - 2 * near, 1, start, start + size - 1, number, 0.0))
    heapify(queue)
    while queue:
        _, open_yet, first, end, number, part = heappop(queue)
        template = templates.words[number]
        # every match of the template spans its middle
        edge = len(template) - least_words(template) + band_of(template) if open_yet else 0
        if first + edge <= end - edge and any(first + edge <= other[3] and end - edge >= other[2] for other in found):
            continue
        if open_yet:
            matched, first, end = align(template, words, first)
            if matched >= least_words(template):
                heappush(queue, (len(template) - 2 * matched, 0, first, end, number, matched / len(template)))
        else:
            found.append((templates.names[number], part, first, end))
    if not found:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    if len(spans) != len(words):  # lower-casing may add marks that part a word
        words_before = np.cumsum([len(WORD.findall(text[a:b].lower())) for a, b in spans])
        place = lambda word: spans[int(np.searchsorted(words_before, word, side="right"))]
    else:
        place = spans.__getitem__
    return sorted(((name, part, place(first)[0], place(end)[1]) for name, part, first, end in found), key=lambda n: (n[2], n[0]))


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """A row for each license notice in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``coverage`` (matched part of the template's words),
    ``start`` and ``end``.  Documents without notice, null and empty texts give no row;
    repeated rows give repeated findings.  Other columns are ignored."""
    known = Templates(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for notice in find_notices(text, known, hashes)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        scan, "doc_id long, license string, coverage double, start long, end long")


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
