"""Toxicity of texts: a small recurrent network over overlapping windows of words.

Each word enters as the sum of two learned vectors: one of the word itself, if it stands
in a few texts of the training sample, and one of its characters, the mean over groups of
its letters.  A gated recurrent unit reads each window in both directions, and attention
pools its states into one score.  A document scores as its worst window, so a remark in
a long text counts like one in a short text.  The network is trained in numpy on a
bounded sample of labelled rows and then applied inside the tasks.  One task trains it, so
that the driver holds its weights only.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled rows that the network is trained on, at most: not toxic, and toxic.
SAMPLE = (2000, 1000)
WINDOW, STRIDE = 32, 24
#: Words in at least so many documents of the sample have a vector of their own, however rare their language is.
KNOWN_FROM = 4
#: Part of the words that each update sees by their letters alone, so that spelling is learned beside known words.
UNKNOWN = 0.5
GROUPS = 16384
#: Bytes of a word's beginnings that count as groups of their own, since insults share stems.
BEGINNINGS = (5, 6, 7)
#: Numbers that the vector of a letter group holds.
SPELLING = 4
HIDDEN = 8
#: Updates of the weights, however many texts there are.
STEPS = 320
RATE = 0.01
DECAY = 0.02
SEED = 41
CACHED_WORDS = 300_000
#: Windows that are scored at once.
CHUNK = 1024
#: Texts whose new words are looked up together.
TEXTS = 200
BATCH = 128
#: Texts from this score on are toxic.
LIMIT = 0.5
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the bytes that spell each word, and how many each word has: all triples, and its beginnings."""
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode() + b"<" * max(BEGINNINGS), np.uint8).astype(np.int64)
    first = np.flatnonzero(letters == ord("<"))[:len(words) + 1]
    begins = letters == ord("<")
    inner = np.flatnonzero(~(begins[1:-1] | begins[2:])[:first[-1]])
    buckets, owners = [letters[inner] * 961 + letters[inner + 1] * 31 + letters[inner + 2]], [np.searchsorted(first, inner, side="right") - 1]
    for size in BEGINNINGS:
        long = np.flatnonzero(np.diff(first) > size + 1)
        value = np.full(len(long), size)
        for i in range(1, size + 1):
            value = (value * 257 + letters[first[long] + i]) % 1_000_003
        buckets.append(value)
        owners.append(long)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order] % GROUPS, np.bincount(owner, minlength=len(words))


def group_means(vectors: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mean vector of each word's letter groups."""
    owner = np.repeat(np.arange(len(counts)), counts)
    sums = [np.bincount(owner, vectors[:, d][flat], len(counts)) for d in range(vectors.shape[1])]
    return (np.stack(sums, axis=1) / counts[:, None]).astype(np.float32)


def window_starts(words: int, stride: int = STRIDE) -> np.ndarray:
    """Starts of the windows that cover all words; a short or empty text has one."""
    return np.arange(0, max(words - WINDOW, 0) + stride, stride)[:max(1, -(-(words - WINDOW) // stride) + 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


class WindowNetwork:
    """Weights of the network.  Vectors hold what a word adds to the gates of both directions."""

    def __init__(self, vocabulary: list[str]):
        rng, gates = np.random.default_rng(SEED), 3 * HIDDEN
        near_zero = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.known = {word: i + 1 for i, word in enumerate(vocabulary)}  # 0: any other word
        self.weights = {"word": near_zero(len(vocabulary) + 1, 2 * gates), "group": near_zero(GROUPS, SPELLING) * 3, "spell": near_zero(SPELLING, 2 * gates),
                        "blank": near_zero(1, 2 * gates), "turn": near_zero(2, HIDDEN, gates) * 3,
                        "look": near_zero(2 * HIDDEN) * 3, "judge": near_zero(2 * HIDDEN) * 3,
                        "bias": np.full(1, -1, np.float32)}

    def inputs(self, known: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What words add to the gates, from their numbers in the vocabulary and their letter groups; row 0 is the blank."""
        spelt = group_means(self.weights["group"], flat, counts) @ self.weights["spell"]
        return self.by_way(np.concatenate([self.weights["blank"], self.weights["word"][known] + spelt]))

    @staticmethod
    def by_way(inputs: np.ndarray) -> np.ndarray:
        """The inputs for each direction."""
        return np.ascontiguousarray(inputs.reshape(len(inputs), 2, 3 * HIDDEN).transpose(1, 0, 2))

    def blank(self) -> np.ndarray:
        return self.by_way(self.weights["blank"])

    def forward(self, table: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores before the sigmoid; ``windows`` holds rows of ``table``, a word's place in each column."""
        h, states, places = HIDDEN, np.empty((WINDOW, len(windows), 2 * HIDDEN), np.float32), np.ascontiguousarray(windows.T)
        for way in (0, 1):
            turn, state = self.weights["turn"][way], np.zeros((len(windows), h), np.float32)
            for t in range(WINDOW)[::-1 if way else 1]:
                new, old = table[way].take(places[t], 0), state @ turn
                gate = _sigmoid(new[:, :2 * h] + old[:, :2 * h])
                fresh = 2 * _sigmoid(2 * (new[:, 2 * h:] + gate[:, h:] * old[:, 2 * h:])) - 1
                if trace is not None:
                    trace.append((way, t, state, gate, fresh, old[:, 2 * h:]))
                state = state + gate[:, :h] * (fresh - state)
                states[t, :, h * way:h * (way + 1)] = state
        heed = states @ self.weights["look"]
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", heed, states)
        if trace is not None:
            trace.append((states, heed, pooled))
        return pooled @ self.weights["judge"] + self.weights["bias"]

    def score(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(table, windows[i:i + CHUNK]) for i in range(0, len(windows), CHUNK)])

    def backward(self, table: np.ndarray, windows: np.ndarray, trace: list, error: np.ndarray) -> tuple[np.ndarray, dict]:
        """Gradients for ``table`` and for the other weights, from the errors of the scores."""
        h, (states, heed, pooled) = HIDDEN, trace.pop()
        grads = {"judge": error @ pooled, "bias": error.sum(keepdims=True), "turn": np.zeros_like(self.weights["turn"])}
        to_pooled = error[:, None] * self.weights["judge"]
        to_heed = heed * (np.einsum("bh,tbh->tb", to_pooled, states) - np.einsum("bh,bh->b", to_pooled, pooled))
        grads["look"] = np.einsum("tb,tbh->h", to_heed, states)
        to_states = heed[:, :, None] * to_pooled + to_heed[:, :, None] * self.weights["look"]
        to_table, carried = np.zeros_like(table), None
        for way, t, state, gate, fresh, old in reversed(trace):
            if t == (0 if way else WINDOW - 1):
                carried = np.zeros_like(state)
            total = carried + to_states[t, :, h * way:h * (way + 1)]
            to_fresh = total * gate[:, :h] * (1 - fresh * fresh)
            to_gate = np.concatenate([total * (fresh - state), to_fresh * old], axis=1) * gate * (1 - gate)
            to_old = np.concatenate([to_gate, to_fresh * gate[:, h:]], axis=1)
            grads["turn"][way] += state.T @ to_old
            carried = total * (1 - gate[:, :h]) + to_old @ self.weights["turn"][way].T
            to_new = np.concatenate([to_gate, to_fresh], axis=1)
            order = np.argsort(windows[:, t], kind="stable")
            rows, starts = np.unique(windows[order, t], return_index=True)
            to_table[way, rows] += np.add.reduceat(to_new[order], starts)
        return to_table.transpose(1, 0, 2).reshape(-1, 6 * h), grads


def _windows(rows: np.ndarray, stride: int) -> np.ndarray:
    """Windows over a text's words (rows of a table whose row 0 is the blank)."""
    starts = window_starts(len(rows), stride)
    padded = np.zeros(starts[-1] + WINDOW, rows.dtype)
    padded[:len(rows)] = rows
    return padded[starts[:, None] + np.arange(WINDOW)]


def train(texts: list[str | None], toxic: list[int], steps: int = STEPS) -> WindowNetwork:
    """Fit the network to labelled texts.

    Each text teaches through its worst window as the network sees it at the time;
    texts that are not toxic also through a random one.  Without texts of both kinds
    there is nothing to learn: every text then scores the same, below ``LIMIT``."""
    if len(set(toxic)) < 2:
        network = WindowNetwork([])
        for name, weights in network.weights.items():
            weights[:] = -1 if name == "bias" else 0
        return network
    split = [words_of(t) for t in texts]
    seen = {w: None for words in split for w in words}
    documents = Counter(w for words in split for w in set(words))
    network, rng = WindowNetwork(sorted(w for w, n in documents.items() if n >= KNOWN_FROM)), np.random.default_rng(SEED)
    place = {w: i + 1 for i, w in enumerate(seen)}
    known = np.array([0, *(network.known.get(w, 0) for w in seen)])
    spelling, every = list(seen), letter_groups(list(seen))
    own = [_windows(np.array([place[w] for w in words], np.int32), STRIDE) for words in split]
    windows, ends = np.concatenate(own), np.cumsum([len(w) for w in own])
    starts, answers = ends - [len(w) for w in own], np.array(toxic, np.float32)
    clean = np.flatnonzero(answers == 0)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    step = 0
    while step < steps:
        scores = network.score(network.inputs(known[1:], *every), windows)
        worst = np.array([s + scores[s:e].argmax() for s, e in zip(starts, ends)])
        chosen = np.concatenate([worst, rng.integers(starts[clean], ends[clean])])
        wanted = np.concatenate([answers, answers[clean]])
        for batch in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // BATCH)):
            step += 1
            used, rows = np.unique(np.append(windows[chosen[batch]].ravel(), 0), return_inverse=True)
            flat, counts = letter_groups([spelling[u - 1] for u in used[1:]])
            rows = rows[:-1].reshape(-1, WINDOW)
            own_vector = np.where(rng.random(len(counts)) < UNKNOWN, 0, known[used[1:]])
            table = network.inputs(own_vector, flat, counts)
            trace: list = []
            error = (_sigmoid(network.forward(table, rows, trace)) - wanted[batch]) / len(batch)
            to_table, grads = network.backward(table, rows, trace, error)
            to_means = to_table[1:] @ network.weights["spell"].T / counts[:, None]
            grads["blank"], grads["spell"] = to_table[:1], group_means(network.weights["group"], flat, counts).T @ to_table[1:]
            grads["word"] = np.zeros_like(network.weights["word"])
            np.add.at(grads["word"], own_vector, to_table[1:])
            grads["group"] = np.stack([np.bincount(flat, np.repeat(to_means[:, d], counts), GROUPS) for d in range(SPELLING)], axis=1)
            for name, grad in grads.items():
                first, second = moments[name]
                first += 0.1 * (grad - first)
                second += 0.01 * (grad * grad - second)
                network.weights[name] -= RATE * (first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
                                                 + DECAY * network.weights[name])
    # the limit lies midway between the lowest toxic and the highest other scores, a few outliers aside
    scores = network.score(network.inputs(known[1:], *every), windows)
    worst = np.maximum.reduceat(scores, starts)
    if 0 < len(clean) < len(answers):
        network.weights["bias"] -= (np.quantile(worst[answers > 0], 0.02) + np.quantile(worst[clean], 0.998)) / 2
    return network


class _Rows(dict):
    """Row of each word in the table of inputs; new words are noted until they are added."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        row = self[word] = len(self) + 1
        return row


def score_texts(texts: list[str | None], network: WindowNetwork, rows: _Rows, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxicity of each text, 0 to 1, and the table of word inputs with the words that were new."""
    windows = []
    for text in texts:
        words = words_of(text)
        windows.append(_windows(np.fromiter(map(rows.__getitem__, words), np.int32, len(words)), STRIDE))
    if rows.new:
        added = network.inputs([network.known.get(w, 0) for w in rows.new], *letter_groups(rows.new))
        table = np.concatenate([table, added[:, 1:]], axis=1)
        rows.new.clear()
    counts = np.array([len(w) for w in windows])
    return _sigmoid(np.maximum.reduceat(network.score(table, np.concatenate(windows)), np.cumsum(counts) - counts)), table


def toxicity_scores(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``doc_id`` and ``text`` of every row.

    All windows of the whole text count.  Null and empty texts score as one blank
    window.  Other columns of ``docs`` are dropped."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, table = _Rows(), network.blank()
        for batch in batches:
            scores = []
            for i in range(0, len(batch), TEXTS):
                if len(rows) > CACHED_WORDS:
                    rows, table = _Rows(), network.blank()
                some, table = score_texts(batch["text"].iloc[i:i + TEXTS].tolist(), network, rows, table)
                scores.append(some)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxicity": np.concatenate([*scores, []]).astype(float)})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        score, StructType([docs.schema["doc_id"], StructField("toxicity", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_network(docs: DataFrame, labels: DataFrame) -> WindowNetwork:
    """Train on labelled documents that are not held out, at most ``SAMPLE`` of each class by a seeded hash."""
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out()).groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit(SEED), "of")
    some = [known.filter(F.col("toxic") == t).orderBy(order, "of").limit(SAMPLE[t]) for t in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), F.col("doc_id") == F.col("of"))
            .select("text", "toxic", "of"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = [row for batch in batches for row in zip(batch["of"], batch["text"], batch["toxic"])]
        if sample:
            sample.sort(key=lambda row: (row[0], row[1] or ""))
            yield pd.DataFrame({"network": [pickle.dumps(train([text for _, text, _ in sample], [int(toxic) for *_, toxic in sample]))]})

    trained = rows.repartition(1).mapInPandas(fit, "network binary").collect()
    return pickle.loads(trained[0]["network"]) if trained else train([], [])


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that learns from the labels of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = fit_network(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity_scores(docs, network).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LIMIT).cast("int").alias("predicted"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below the limit, with their columns."""
    network = fit_network(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    fine = toxicity_scores(docs, network).filter(F.col("toxicity") < LIMIT).select(F.col("doc_id").alias("fine_id"))
    return docs.join(fine, docs["doc_id"].eqNullSafe(fine["fine_id"]), "left_semi")
