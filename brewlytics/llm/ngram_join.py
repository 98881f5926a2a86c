"""Near-duplicate documents by exact Jaccard similarity of word shingles.

A set's shingles are dealt to cells of the hash range, and the content of each
cell is a signature (partition and enumerate).  Two sets that differ in at most
d shingles differ in at most d cells, so sets that are similar enough must share
signatures.  The number of cells depends on the band of set sizes; a set near
the upper end of its band also signs in the next one, where larger partners are.
The few shingles of a short text may share cells, so that one difference changes all
of them; there each shingle is a signature, also for the larger sets that short ones
may link with.

* Signatures are packed by hash range and matched range by range.
* Signatures of few sets give pairs, kept only if the pair shares as many cells
  as its sizes demand.
* Signatures of many sets (a passage in thousands of documents) give no pairs.
  A set may leave them out unless so many of its cells are common that a partner
  could share no other one; such sets are chained through their common cells.
* The resulting candidate groups are compared exactly, in blocks of bounded
  size, so one family of copies may be as large as it likes.

No link is lost and none is added: the result equals that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlytics.llm.graph import connected_components
from brewlytics.llm.shingles import WordHashes, mix, shingle_set
from brewlytics.session import materialize

#: Sets may link up from this similarity, as a fraction of whole numbers.
SIMILAR = (75, 100)
WIDTH = 5
#: Sizes of a band grow by this factor; a band has twice as many cells as its smallest set has shingles.
BAND = 4
#: Sets with fewer shingles sign each one; the bands begin here.
SHORT = BAND ** 2
#: Signatures of more sets than this are common: they give no pairs.
COMMON = 8
#: Sets that one task compares with each other or with as many others.
BLOCK = 2048
#: Shingles whose signatures one task matches, about.
RANGE_SHINGLES = 4_000_000
SIG_BYTES = 5


def _class_key(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _most_differences(a, b):
    """Largest size of the symmetric difference of two similar sets of sizes a and b."""
    num, den = SIMILAR
    return (a + b) * (den - num) // (den + num)


def cell_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """A signature for each cell of the band that holds shingles of the set."""
    cells = np.uint64(2 * BAND ** band)
    place = ((shingles >> np.uint64(32)) * cells) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return mix(np.add.reduceat(shingles, starts) + place[starts] * np.uint64(2 * band + 1))


def band_of(size: int) -> int:
    band = 0
    while BAND ** (band + 1) <= size:
        band += 1
    return band


def signatures(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The signatures of a set: its own (0), and those by which it meets sets of the next or the short sizes (1)."""
    size = len(shingles)
    singly = lambda: mix(~shingles)
    if size < SHORT:
        return [(0, singly())]
    band = band_of(size)
    found = [(0, cell_signatures(shingles, band))]
    if size * SIMILAR[0] <= (SHORT - 1) * SIMILAR[1]:
        found.append((1, singly()))
    elif size * SIMILAR[1] >= BAND ** (band + 1) * SIMILAR[0]:
        found.append((1, cell_signatures(shingles, band + 1)))
    return found


def shingle_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class_key``: equal for equal shingle sets, null for empty ones."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys = [], []
            for text in batch["text"]:
                found = shingle_set(text, hashes, WIDTH)
                sizes.append(len(found))
                keys.append(_class_key(found) if len(found) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes,
                                "class_key": pd.array(keys, dtype="Int64")})

    return docs.select("doc_id", "text").mapInPandas(
        features, "doc_id long, n_shingles long, class_key long")


def _packed_signatures(docs: DataFrame, ranges: int) -> DataFrame:
    """A row for each batch of documents and range of signatures, with the signatures of each set."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            seen, sigs, heads = set(), [], []
            for text in batch["text"]:
                found = shingle_set(text, hashes, WIDTH)
                size = len(found)
                key = _class_key(found) if size else None
                if not size or key in seen:
                    continue
                seen.add(key)
                for up, own in signatures(found):
                    sigs.append(own)
                    heads.append((key, len(own), size, up))
            if not sigs:
                continue
            head = np.array(heads, dtype=np.int64)
            owner = np.repeat(np.arange(len(head)), head[:, 1])
            every = np.concatenate(sigs)
            part = (((every >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            every, owner, part = every[order], owner[order], part[order]
            ends = np.searchsorted(part, np.arange(ranges + 1))
            rows = []
            for r in np.flatnonzero(np.diff(ends)):
                own, sig = owner[ends[r]:ends[r + 1]], every[ends[r]:ends[r + 1]]
                sets, counts = np.unique(own, return_counts=True)
                rows.append((int(r), head[sets, 0].tobytes(), head[sets, 1:].astype(np.int32).tobytes(),
                             counts.astype(np.int32).tobytes(),
                             sig.view(np.uint8).reshape(-1, 8)[:, :SIG_BYTES].tobytes()))
            yield pd.DataFrame(rows, columns=["part", "keys", "heads", "counts", "sigs"])

    return docs.select("text").mapInPandas(
        sign, "part int, keys binary, heads binary, counts binary, sigs binary")


def _match_range(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sets of one range that share signatures.

    ``common`` false: sets ``a`` and ``b`` share ``shared`` rare signatures and need
    ``need`` in all.  ``common`` true: set ``a`` has the common signature ``b``, and
    ``need`` of its cells suffice for a link."""
    join = lambda col, kind: np.frombuffer(b"".join(pdf[col]), kind)
    keys, heads = join("keys", np.int64), join("heads", np.int32).reshape(-1, 3).astype(np.int64)
    raw = join("sigs", np.uint8).reshape(-1, SIG_BYTES)
    sigs = np.zeros((len(raw), 8), np.uint8)
    sigs[:, :SIG_BYTES] = raw
    sigs = sigs.view(np.int64).ravel()
    owner = np.repeat(np.arange(len(keys)), join("counts", np.int32))
    del raw
    # sets that equal one of another batch count once
    _, first, same = np.unique(np.stack([keys, heads[:, 2]]), axis=1, return_index=True, return_inverse=True)
    owner = first[same.ravel()][owner]
    order = np.lexsort((owner, sigs))
    sigs, owner = sigs[order], owner[order]
    fresh = np.concatenate(([True], (sigs[1:] != sigs[:-1]) | (owner[1:] != owner[:-1])))[:len(sigs)]
    sigs, owner = sigs[fresh], owner[fresh]
    starts = np.flatnonzero(np.concatenate(([True], sigs[1:] != sigs[:-1]))[:len(sigs)])
    sizes = np.diff(np.append(starts, len(sigs)))
    pairs = []
    for size in range(2, COMMON + 1):
        at = starts[sizes == size]
        pairs += [np.stack([owner[at + i], owner[at + j]], axis=1) for i in range(size) for j in range(i + 1, size)]
    columns = ["common", "a", "b", "a_up", "b_up", "shared", "need"]
    out = []
    if pairs and len(pairs := np.concatenate(pairs)):
        pairs, shared = np.unique(pairs, axis=0, return_counts=True)
        a, b = pairs.T
        swap = keys[a] > keys[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        small, large = np.minimum(heads[a, 1], heads[b, 1]), np.maximum(heads[a, 1], heads[b, 1])
        need = np.maximum(heads[a, 0], heads[b, 0]) - _most_differences(small, large)
        # two sets that both sign outside their band meet in their own
        good = (heads[a, 2] + heads[b, 2] < 2) & (small * SIMILAR[1] >= large * SIMILAR[0])
        a, b = a[good], b[good]
        out.append(pd.DataFrame({"common": False, "a": keys[a], "b": keys[b], "a_up": heads[a, 2],
                                 "b_up": heads[b, 2], "shared": shared[good], "need": need[good]}))
    often = np.repeat(sizes > COMMON, sizes)
    if often.any():
        own = owner[often]
        largest = heads[own, 1] * SIMILAR[1] // SIMILAR[0]
        out.append(pd.DataFrame({"common": True, "a": keys[own], "b": sigs[often] * 65536 + int(pdf["part"].iloc[0]) % 65536,
                                 "a_up": heads[own, 2], "b_up": 0, "shared": 1,
                                 "need": heads[own, 0] - _most_differences(heads[own, 1], largest)}))
    return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)


def candidate_links(docs: DataFrame, shingles: int) -> DataFrame:
    """Pairs ``a``, ``b`` of shingle classes whose closure holds every similar pair.

    The signatures are cut into more ranges the more ``shingles`` the documents have in all."""
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shingles // RANGE_SHINGLES))
    found = materialize(_packed_signatures(docs, ranges).groupBy("part").applyInPandas(
        _match_range, "common boolean, a long, b long, a_up int, b_up int, shared long, need long"))
    usual = found.filter("common")
    held = usual.groupBy("a", "a_up").agg(F.count(F.lit(1)).alias("held"), F.max("need").alias("need"))
    held_by = lambda x: held.select(F.col("a").alias(f"{x}_key"), F.col("a_up").alias(f"{x}_key_up"),
                                    F.col("held").alias(f"{x}_held"))
    pairs = (found.filter("not common").groupBy("a", "b", "a_up", "b_up")
             .agg(F.sum("shared").alias("shared"), F.max("need").alias("need"))
             .join(held_by("a"), F.expr("a = a_key and a_up = a_key_up"), "left")
             .join(held_by("b"), F.expr("b = b_key and b_up = b_key_up"), "left")
             .filter("shared + least(coalesce(a_held, 0), coalesce(b_held, 0)) >= need").select("a", "b"))
    only_common = held.filter("held >= need").select(F.col("a").alias("k"), F.col("a_up").alias("k_up"))
    chained = usual.join(only_common, F.expr("a = k and a_up = k_up"), "left_semi").select("a", F.col("b").alias("sig"))
    hubs = chained.groupBy("sig").agg(F.min("a").alias("b")).withColumnRenamed("sig", "hub_sig")
    return pairs.unionByName(chained.join(hubs, F.col("sig") == F.col("hub_sig")).select("a", "b").distinct())


def _link_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Links between similar texts of two blocks (or within one), as a spanning forest."""
    _, left, right = key
    hashes = WordHashes()
    sets = [shingle_set(t, hashes, WIDTH) for t in pdf["text"]]
    ids, sizes = pdf["doc_id"].to_numpy(), np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(terms, kind="stable")
    postings, ends = owner[order], np.concatenate(([0], np.cumsum(np.bincount(terms))))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    root = np.arange(len(sets))
    in_left = (pdf["block"] == left).to_numpy()
    links = []
    for i in np.flatnonzero(in_left):
        if (root == root[i]).all():
            continue
        own = terms[offsets[i]:offsets[i + 1]]
        own = own[ends[own + 1] - ends[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([postings[ends[t]:ends[t + 1]] for t in own]), minlength=len(sets))
        near = SIMILAR[1] * common >= SIMILAR[0] * (sizes[i] + sizes - common)
        if left != right:
            near &= ~in_left
        for other in np.unique(root[near]):
            if other != root[i]:
                links.append((ids[i], ids[other]))
                root[root == other] = root[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when the Jaccard similarity of their sets of five-word shingles
    is 0.75 or more; ``component_id`` is the smallest ``doc_id`` that links reach.
    Null, empty and blank texts have no shingles and link with nothing.  Rows that
    repeat a ``doc_id`` are all returned.  Other columns of ``docs`` are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(shingle_classes(docs))
    classes = (rows.filter("class_key is not null and doc_id is not null")
               .groupBy("class_key").agg(F.min("doc_id").alias("first_id")))
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    groups = connected_components(candidate_links(docs, shingles), "a", "b")
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = groups.join(classes, F.col("node") == F.col("class_key")).select("first_id", "component")
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"))
    members = materialize(members.join(blocks.withColumnRenamed("component", "c"), F.col("component") == F.col("c"))
                          .select("first_id", "component", "blocks",
                                  F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int").alias("block")))
    texts = docs.join(members, F.col("doc_id") == F.col("first_id")).dropDuplicates(["doc_id"])
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("l"), F.greatest("block", other).alias("r")))
    links = (texts.withColumn("meet", F.explode(meets))
             .select("component", F.col("meet.l").alias("l"), F.col("meet.r").alias("r"), "block", "doc_id", "text")
             .groupBy("component", "l", "r").applyInPandas(_link_block, "a long, b long"))
    near = connected_components(links, "a", "b")
    named = classes.join(near, F.col("first_id") == F.col("node"), "left").select(
        F.col("class_key").alias("of"), F.coalesce("component", "first_id").alias("component_id"))
    return (rows.join(named, F.col("class_key") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies: of each component the smallest ``doc_id`` stays."""
    kept = near_duplicate_groups(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
