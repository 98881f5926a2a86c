"""Personal data in texts: values of certain forms, and the terms that give them away.

Mail addresses, network addresses, card and telephone numbers are found by their form.
Removing them is not enough where other words of the text still tell whose they were.
How strongly a term reveals a value is estimated from the whole corpus: their pointwise
mutual information as a share of the value's information content.  It is 1 if the term
occurs only where the value does, and 0 if it says nothing.  In texts that hold the
value, revealing terms are removed too, and less revealing ones are generalised.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# no match begins inside a run of digits, since one that begins at its start is further left
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{2,}")
#: Words on either side of a value that count as its company.
NEAR = 12
#: Different surroundings in which a term must stand beside a value before it can reveal it.
SURROUNDINGS = 3
#: From these shares of a value's information on, a term is generalised or removed.
GENERALISE, REMOVE = 0.65, 0.85
#: Terms that one task counts before it hands them on.
COUNTED_TERMS = 200_000
#: Parts that the rows of one frequent value are dealt to.
SALTS = 16
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_NEAR = pa.list_(pa.struct([("value", pa.string()), ("surroundings", pa.int64()), ("terms", pa.list_(pa.string()))]))


def find_emails(text: str) -> list[tuple[int, int]]:
    """Spans of mail addresses, found from their ``@``, so that long runs of letters take linear time."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if domain and start < at:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """All values as (kind, start, end), in the order of ``KINDS`` and then of their starts."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [("email", *span) for span in find_emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m.group().split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def company(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, list[str]]]:
    """Each value of a text with a hash of its surroundings and the terms near it, other values left out."""
    covered = sorted((start, end) for _, start, end in found)
    words, after = [], 0
    for start, end in merged(covered):
        words += WORD.finditer(text, after, start)
        after = end
    words += WORD.finditer(text, after)
    starts, near = [m.start() for m in words], []
    for kind, start, end in found:
        middle = bisect_left(starts, start)
        terms = [m.group().lower() for m in words[max(0, middle - NEAR):middle + NEAR]]
        value = text[start:end].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:end])
        surroundings = int.from_bytes(blake2b(" ".join(terms).encode(), digest_size=8).digest(), "little", signed=True)
        near.append((f"{kind}:{value}", surroundings, sorted(set(terms))))
    return near


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def find_everywhere(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``spans``, and where values were found also ``text`` and ``near``, their company."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [find_values(text) for text in texts]
            near = [company(text, spans) for text, spans in zip(texts, found)]
            as_rows = lambda names, lists: [[dict(zip(names, item)) for item in items] for items in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(as_rows(("kind", "start", "end"), found), _SPANS),
                 pa.array(as_rows(("value", "surroundings", "terms"), near), _NEAR),
                 pa.array([text if spans else None for text, spans in zip(texts, found)], pa.string())],
                ["doc_id", "spans", "near", "text"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}, " \
             "near array<struct<value:string,surroundings:long,terms:array<string>>>, text string"
    return docs.mapInArrow(find, schema).withColumn("row", F.monotonically_increasing_id())


def documents_with_term(docs: DataFrame) -> DataFrame:
    """``term`` and ``with_term``, the number of documents that hold it, for every term of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["term", "n"])

        for batch in batches:
            for text in batch.column("text"):
                seen.update(set(WORD.findall(text.as_py().lower())))
                if len(seen) > COUNTED_TERMS:
                    yield handed_on()
                    seen.clear()
        yield handed_on()

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def revealing_terms(near: DataFrame, terms: DataFrame, documents: int) -> DataFrame:
    """``value``, ``term`` and ``reveals`` for the terms that stand beside a value in enough different surroundings.

    ``near`` has one row for each ``value`` of a document ``row``, with the ``terms``
    near it; ``terms`` counts the documents of each term."""
    pairs = (near.select("row", "value", "surroundings", F.explode("terms").alias("term")).groupBy("value", "term")
             .agg(F.count_distinct("surroundings").alias("different"), F.count_distinct("row").alias("with_both"))
             .filter(F.col("different") >= SURROUNDINGS))
    values = near.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    information = F.log(documents / F.col("with_value"))
    shared = F.log(F.col("with_both") * documents / (F.col("with_value") * F.col("with_term")))
    return (pairs.join(values, "value").join(terms, "term").filter(F.col("with_value") < documents)
            .select("value", "term", (shared / information).alias("reveals")))


def generalised(term: str) -> str:
    """What stays of a term: the order of magnitude of a number, the initial of a word."""
    return term[0] + "0" * (len(term) - 1) if term.isdecimal() else term[0] + "."


def sanitise(text: str, found: list[dict], reveals: dict[str, float]) -> tuple[list[dict], str]:
    """The spans of a text with those of revealing terms, and the text without all of them."""
    covered = merged(sorted((s["start"], s["end"]) for s in found))
    kinds = {s["start"]: s["kind"] for s in reversed(found)}
    changes = {span: f"[{kinds[span[0]]}]" for span in covered}
    starts, terms = [start for start, _ in covered], []
    for m in WORD.finditer(text) if reveals else ():
        share = reveals.get(m.group().lower())
        before = bisect_left(starts, m.end()) - 1
        if share is None or before >= 0 and covered[before][1] > m.start():
            continue
        terms.append({"kind": "term", "start": m.start(), "end": m.end()})
        changes[m.span()] = "[removed]" if share >= REMOVE else generalised(m.group())
    pieces, after = [], 0
    for (start, end), instead in sorted(changes.items()):
        pieces += text[after:start], instead
        after = end
    return found + terms, "".join(pieces) + text[after:]


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every row of ``docs`` (``doc_id``, ``text``), and the texts without it.

    Returns ``doc_id``, ``spans`` (``kind``, ``start``, ``end`` in code points, end
    exclusive; by kind, then by start) and ``clean_text``, null where nothing was found
    and the text can stay.  Kinds are those of ``KINDS``, then ``term`` for words that
    reveal one of the text's values.  A null text counts as empty.  Rows that repeat a
    ``doc_id`` are documents of their own; copies add no evidence, since a term must
    stand beside a value in different surroundings.  Other columns are ignored."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = materialize(find_everywhere(docs))
    near = found.select("row", F.explode("near").alias("of")).select("row", "of.*")
    salt = F.pmod("row", F.lit(SALTS)).cast("int").alias("salt")
    revealing = (revealing_terms(near, documents_with_term(docs), found.count()).filter(F.col("reveals") >= GENERALISE)
                 .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    told = (near.select("row", salt, "value", F.explode("terms").alias("term")).join(revealing, ["value", "term", "salt"])
            .groupBy("row", "term").agg(F.max("reveals").alias("reveals"))
            .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "reveals"))).alias("told")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = batch.column("spans").to_pylist(), []
            for i, (text, told) in enumerate(zip(batch.column("text"), batch.column("told"))):
                cleaned = None
                if text.is_valid:
                    spans[i], cleaned = sanitise(text.as_py(), spans[i], dict(told.as_py() or ()))
                texts.append(cleaned)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS), pa.array(texts, pa.string())],
                                             ["doc_id", "spans", "clean_text"])

    return found.drop("near").join(told, "row", "left").mapInArrow(
        clean, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}, clean_text string")


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = remove_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
