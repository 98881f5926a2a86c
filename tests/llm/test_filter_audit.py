"""The filter audit against running every order of the filters over each part."""

from itertools import permutations

import pytest

from brewlytics.llm.filter_audit import audit_documents

SHORT, LONG = "few words", " ".join(f"w{i}" for i in range(60))
DOCS = [(1, LONG, "a"), (2, LONG, "a"), (3, SHORT, "a"), (4, SHORT + " & more", "b"), (5, LONG + " #", "b"), (6, "AB CD " * 40, "a"),
        (7, None, None), (8, "", ""), (None, LONG, "b"), (9, "one two " * 50, "b"), (9, "one two " * 50, "b"), (10, LONG + " é" * 9, None)]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (5, 1, 1), (5, 1, 1), (6, None, 1), (99, 1, 1)]


def fails(doc, docs):
    text = doc[1] or ""
    words, held = text.split(), {"A"} if len(text.split()) < 50 else set()
    held |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    held |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
    held |= {"D"} if set(text) & set("#$%&*|") else set()
    earlier = any(doc[0] is not None and o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in docs)
    return held | ({"E"} if earlier else set())


def every_order(docs, labels):
    good, toxic = ({row[0] for row in labels if row[i] == 1} for i in (1, 2))
    found = {}
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], fails(d, docs)) for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                removed_by[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in rows) - len(gone), sum(r[1] == {name} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
        for (of, order, step), counts in found.items():
            if of == part:
                counts.append(removed_by[order[step - 1]])
    return found


@pytest.mark.parametrize("docs", [DOCS, DOCS[:2], []])
def test_every_order(spark, docs):
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, source string, row int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_documents(frame, labels).collect()}
    assert got == every_order(docs, LABELS)
