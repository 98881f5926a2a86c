"""Personal data: values against plain patterns, and terms that reveal them.

All names, addresses and numbers are made up for these tests.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlytics.llm.personal_data import find_values, passes_luhn, remove_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_values(text):
    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m.group())]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a_.@-+%1205 ()é", max_size=60))
def test_values_match_plain_patterns(text):
    assert find_values(text) == plain_values(text)


def test_luhn():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


def test_long_runs_take_linear_time():
    assert find_values("a" * 300_000 + " " + "1" * 300_000 + "@" * 50_000) == []


def test_terms_that_reveal_a_value(spark):
    filler = [f"the clerk{i} wrote a note{i} about it one day" for i in range(200)]
    told = [f"the {a} wrote Kowalczyk k@mail.example about {a} day" for a in ("nurse", "driver", "lawyer", "singer")]
    docs = [*told, *filler, "Kowalczyk alone", None, "", "k@mail.example and 10.0.0.1"]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(docs)], "doc_id long, text string, row string")
    got = {r.doc_id: r for r in remove_personal_data(frame).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(told):
        spans = [(s.kind, text[s.start:s.end]) for s in got[i].spans]
        assert spans == [("email", "k@mail.example"), ("term", "Kowalczyk")]
        assert got[i].clean_text == text.replace("k@mail.example", "[email]").replace("Kowalczyk", "[removed]")
    assert [got[len(docs) - 4 + i].spans for i in range(3)] == [[], [], []]
    assert got[len(docs) - 1].clean_text == "[email] and [ip]" and got[5].clean_text is None


def test_copies_are_no_evidence(spark):
    frame = spark.createDataFrame([(i, "Kowalczyk k@mail.example" if i < 9 else f"t{i}") for i in range(99)], "doc_id long, text string")
    assert {s.kind for r in remove_personal_data(frame).collect() for s in r.spans} == {"email"}


def test_no_documents(spark):
    assert remove_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
