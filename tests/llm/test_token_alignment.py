"""Token alignment against comparing the byte ranges of all tokens."""

import hashlib
import os
from collections import Counter

import pytest

from brewlytics.llm import token_alignment
from brewlytics.llm.token_alignment import ByteLevel, Pieces, align_documents

DOCS = [(1, "Hello world, ein größeres Wort!"), (2, "Hello  world\n\n\tof tokens 12345"), (2, "Hello  world\n\n\tof tokens 12345"), (3, None), (4, ""),
        (5, "a ▁ sign that one side reads as a space"), (None, "🍺 naïve <|endoftext|> </s> <0x41>"), (6, " "), (7, "word " * 3000), (8, "x" * 5000)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteLevel(f"{folder}/byte_bpe_50k.json"), Pieces(f"{folder}/piece_bpe_32k.model")


def ranges(ids, tokens):
    ends = [sum(len(tokens[i]) for i in ids[:n]) for n in range(len(ids) + 1)] if len(ids) < 500 else None
    if ends is None:
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(tokens[i]))
    return list(zip(ends, ends[1:]))


def by_ranges(docs, a, b):
    rows, count = [], Counter()
    for doc_id, text in docs:
        ids = (a.encode([text])[0].tolist(), b.encode([text])[0].tolist()) if text else ([], [])
        whole = [b"".join(v.tokens[i] for i in own) for v, own in zip((a, b), ids)]
        if not text or whole != [(" " + text).encode()] * 2:
            ids = [], []
        left, right = ranges(ids[0], a.tokens), ranges(ids[1], b.tokens)
        links, first = [], 0
        for i, (start, end) in zip(ids[0], left):
            while right[first][1] <= start:
                first += 1
            for j in range(first, len(right)):
                if right[j][0] >= end:
                    break
                links.append((i, ids[1][j]))
        cuts = sorted({e for _, e in left} & {e for _, e in right})
        groups = ["|".join(",".join(str(i) for i, (s, e) in zip(own, spans) if since <= s and e <= cut) for own, spans in zip(ids, (left, right)))
                  for since, cut in zip([0, *cuts], cuts)] if len(left) < 500 else None
        rows.append((doc_id, ids, len(cuts), groups, links))
        count.update(set(links))
    highest = {}
    for (i, _), n in count.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(doc_id, len(ids[0]), len(ids[1]), cuts, len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links),
             groups and hashlib.sha256(";".join(groups).encode()).hexdigest()) for doc_id, ids, cuts, groups, links in rows]


@pytest.mark.parametrize("batch", [3, 1_000_000])
def test_alignment(spark, tokenizers, monkeypatch, batch):
    monkeypatch.setattr(token_alignment, "BATCH_LINKS", batch)
    frame = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, batch string, n_a int").repartition(3)
    got = sorted(map(tuple, align_documents(frame, *tokenizers).collect()), key=str)
    want = sorted(by_ranges(DOCS, *tokenizers), key=str)
    assert [g[:7] for g in got] == [w[:7] for w in want]
    assert all(w[7] is None or g[7] == (w[7] or "") for g, w in zip(got, want))
    assert got[[g[0] for g in got].index(5)][1:] == (0, 0, 0, 0, 0, 0, "")


def test_no_documents(spark, tokenizers):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *tokenizers).collect() == []
