"""Byte-level BPE: texts to token ids and back, with a public vocabulary of ranks.

Each match of the split pattern is encoded alone.  A segment tree over its byte
positions holds, for every live token, the rank of its pair with the next one; the
root shows the leftmost lowest rank.  A merge changes three leaves, so a match of n
bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: White space as Unicode defines it; the regex library's own ``\s`` also has the four ASCII separators.
SPACE = r"\p{White_Space}"
SPLIT = rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"""
CACHED_PIECES = 400_000
_NONE = 1 << 60


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> dict[bytes, int]:
    """Rank of every token; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tokens: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [_NONE] * (2 * leaves)
    for i in range(n - 1):
        tree[leaves + i] = ranks.get(piece[i:i + 2], _NONE)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, rank: int) -> None:
        node = leaves + i
        tree[node] = rank
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while (least := tree[1]) != _NONE:
        node = 1
        while node < leaves:
            node *= 2
            node += tree[node] != least
        i = node - leaves
        gone = after[i]
        tokens[i] += tokens[gone]
        tokens[gone] = None
        after[i] = following = after[gone]
        put(gone, _NONE)
        if following < n:
            before[following] = i
            put(i, ranks.get(tokens[i] + tokens[following], _NONE))
        else:
            put(i, _NONE)
        if before[i] >= 0:
            put(before[i], ranks.get(tokens[before[i]] + tokens[i], _NONE))
    return [ranks[t] for t in tokens if t is not None]


class _Encoded(dict):
    """Ids of each piece as little-endian 32-bit numbers, remembered for the pieces met lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(merge_bytes(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


def _with_column(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, name])


def _schema(frame: DataFrame, name: str):
    return frame.withColumn(name, F.lit(b"")).schema


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encoding(ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> Step:
    """The step that adds the token ids of a text column to batches of rows."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = _Encoded(ranks), regex.compile(SPLIT)
        for batch in batches:
            column = batch.column(batch.schema.names.index(text))
            yield _with_column(batch, out, [b"".join(map(known.__getitem__, split.findall(t.as_py() or ""))) for t in column])

    return encode


def decoding(ranks: dict[bytes, int], ids: str = "token_ids", out: str = "text_bytes") -> Step:
    """The step that adds the bytes that token ids stand for to batches of rows."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in ranks.items()}.__getitem__
        for batch in batches:
            column = batch.column(batch.schema.names.index(ids))
            yield _with_column(batch, out, [b"".join(map(token, np.frombuffer(v.as_py() or b"", "<u4").tolist())) for v in column])

    return decode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column, as little-endian unsigned 32-bit numbers in one binary value.

    Null and empty texts have no ids.  The strings of special tokens are ordinary text."""
    return docs.mapInArrow(encoding(ranks, text, out), _schema(docs, out))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "text_bytes") -> DataFrame:
    """Add the bytes that token ids stand for."""
    return encoded.mapInArrow(decoding(ranks, ids, out), _schema(encoded, out))


def encode_and_check(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the digests of the ids and of the bytes decoded from them, for every row."""
    encoded = encode_texts(docs.select("doc_id", F.col("text").cast("string").alias("text")), ranks).select("doc_id", "token_ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_and_check(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks())


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens``, ``token_ids`` and the digest of the bytes decoded from them, for every row of ``docs``.

    One step encodes and decodes, so that a task needs a single Python worker."""
    ranks = read_ranks()

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoding(ranks)(encoding(ranks)(batches)):
            digests = [sha256(v.as_py()).hexdigest() for v in batch.column("text_bytes")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), batch.column("token_ids"), pa.array(digests, pa.string())],
                                             ["doc_id", "source", "token_ids", "decoded_sha256"])

    texts = docs.select("doc_id", "source", F.col("text").cast("string").alias("text"))
    schema = texts.drop("text").withColumn("token_ids", F.lit(b"")).withColumn("decoded_sha256", F.lit("")).schema
    return texts.mapInArrow(both_ways, schema).select(
        "doc_id", "source", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids", "decoded_sha256")
