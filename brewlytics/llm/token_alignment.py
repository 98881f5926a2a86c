"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both token lists of a text end at certain bytes.  Each list has a dictionary from these
ends to places in the list; the ends that both share cut the lists into groups that
cover equal bytes.  Within a group, tokens link where their bytes overlap.  Over the
whole corpus it is then counted in how many documents each pair of ids is linked, which
tells the counterpart of a token from chance neighbours.

Documents are packed into batches.  A batch counts its pairs itself and later receives
the totals of these pairs alone, so neither a frequent pair nor the table of all pairs
ever has to fit one task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from brewlytics.session import materialize

#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links of the documents that are counted together, about.
BATCH_LINKS = 1_000_000
#: Documents that are handed on together.
ROWS = 256
B_BITS = 16


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary whose ids follow the order of its merges.  Its file is read here, for all tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()

    @cached_property
    def tokens(self) -> list[bytes]:
        ids, letters = json.loads(self.content)["model"]["vocab"], byte_letters()
        return [bytes(map(letters.__getitem__, token)) for token in sorted(ids, key=ids.__getitem__)]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(self.tokens)}, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + text) for text in texts]


class Pieces:
    """A piece vocabulary with single bytes for characters that it lacks; it puts a space before every text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def tokens(self) -> list[bytes]:
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list stand before each end that both lists have."""
    places_a, places_b = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
    both = sorted(places_a.keys() & places_b.keys())
    return list(map(places_a.__getitem__, both)), list(map(places_b.__getitem__, both))


def group_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens that overlap, for the groups of a text at once: each end within a group closes one link."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)]
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class Alignment:
    """Aligns texts, with what it needs of both vocabularies at hand."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in v.tokens]) for v in (a, b)]
        self.names = [np.array([str(i) for i in range(len(v.tokens))], object) for v in (a, b)]
        self.bytes_of_b = np.array(b.tokens, object)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text the tokens of both sides, the groups, these as text, and the linked ids as ``a << B_BITS | b``.

        Empty texts, and those whose bytes the pieces do not keep, have nothing.  A
        byte-level vocabulary keeps all bytes."""
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            if text and b"".join(self.bytes_of_b[b].tolist()) == (" " + text).encode():
                yield self._align(a, b)
            else:
                yield 0, 0, 0, "", np.empty(0, np.uint32)

    def _align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray]:
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
        names_a, names_b = (names[ids].tolist() for names, ids in zip(self.names, (a, b)))
        groups, i, j = [], 0, 0
        for to_i, to_j in zip(*common_ends(ends_a.tolist(), ends_b.tolist())):
            left = names_a[i] if to_i == i + 1 else ",".join(names_a[i:to_i])
            groups.append(left + "|" + (names_b[j] if to_j == j + 1 else ",".join(names_b[j:to_j])))
            i, j = to_i, to_j
        left, right = group_links(ends_a, ends_b)
        return len(a), len(b), len(groups), ";".join(groups), a[left] << B_BITS | b[right]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, batch long, pairs binary, times binary"


def align_texts(docs: DataFrame, a: ByteLevel, b: Pieces) -> DataFrame:
    """Add the alignment to every row of ``docs`` (``doc_id``, ``text``).

    ``groups`` lists the ids of both tokenizers, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs``
    and ``times`` hold the row's different linked id pairs and how often each is linked;
    rows of one ``batch`` are counted together."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment, number, links = Alignment(a, b), TaskContext.get().partitionId() << 32, 0
        for some in batches:
            for start in range(0, some.num_rows, ROWS):
                part, rows = some.slice(start, ROWS), []
                for n_a, n_b, n_groups, groups, linked in alignment.align([text or "" for text in part.column("text").to_pylist()]):
                    pairs, times = np.unique(linked, return_counts=True)
                    rows.append((n_a, n_b, n_groups, len(linked), groups, number, pairs.tobytes(), times.astype(np.uint32).tobytes()))
                    links += len(linked)
                    if links > BATCH_LINKS:
                        number, links = number + 1, 0
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}"
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(align, schema)


def batch_pairs(aligned: DataFrame) -> DataFrame:
    """``batch``, ``a``, ``pair`` and ``n``, the number of the batch's documents that hold the pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = None, []

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, n = np.unique(np.frombuffer(b"".join(held), np.uint32).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (np.full(len(pairs), number or 0), pairs >> B_BITS, pairs, n))), ["batch", "a", "pair", "n"])

        for some in batches:
            for batch, pairs in zip(some.column("batch").to_pylist(), some.column("pairs")):
                if batch != number:
                    yield from counted()
                    number, held = batch, []
                held.append(pairs.as_py())
        yield from counted()

    return aligned.select("batch", "pairs").mapInArrow(count, "batch long, a long, pair long, n long")


def _look_up(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """What the totals of a batch's pairs say about each of its documents."""
    order = np.argsort(totals["pair"].to_numpy())
    pairs, count, best = (totals[name].to_numpy()[order] for name in ("pair", "count", "best"))
    n_best, count_sum = [], []
    for own, times in zip(documents["pairs"], documents["times"]):
        at = np.searchsorted(pairs, np.frombuffer(own.as_py(), np.uint32))
        often = np.frombuffer(times.as_py(), np.uint32).astype(np.int64)
        n_best.append(int(often @ best[at]))
        count_sum.append(int(often @ count[at]))
    kept = documents.drop_columns(["batch", "pairs", "times"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the corpus says about a row's links.

    ``count_sum`` adds up, over the links, the documents of the corpus that hold the same
    id pair linked; ``n_best`` is the number of links whose pair no other pair of the same
    first id exceeds.  ``aligned`` must be stored, since batches are read twice."""
    by_batch = materialize(batch_pairs(aligned))
    counts = by_batch.groupBy("a", "pair").agg(F.sum("n").alias("count"))
    highest = counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("highest"))
    totals = (counts.join(highest, F.col("a") == F.col("of"))
              .select(F.col("pair").alias("known"), "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    needed = by_batch.join(totals, F.col("pair") == F.col("known")).select("batch", "pair", "count", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("batch", "pairs", "times")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    return aligned.groupBy("batch").cogroup(needed.groupBy("batch")).applyInArrow(_look_up, schema)


def align_documents(docs: DataFrame, a: ByteLevel, b: Pieces) -> DataFrame:
    """Token and link counts of every row of ``docs`` (``doc_id``, ``text``), and the digest of its groups.

    Null and empty texts have no tokens, nor have texts whose bytes one of the
    tokenizers does not keep; their digest is ''.  Rows that repeat a ``doc_id`` count
    as documents of their own.  Other columns are ignored."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = materialize(align_texts(docs, a, b).withColumn("groups_sha256", digest).drop("groups"))
    return link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_corpus(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The alignment of both public tokenizers over all documents; their folder defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           ByteLevel(os.path.join(folder, "byte_bpe_50k.json")), Pieces(os.path.join(folder, "piece_bpe_32k.model")))
