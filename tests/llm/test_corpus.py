"""Corpus operators against plain Python over small rows, odd ones included.

All texts, keys and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.types import StructType

from brewlytics.llm import (byte_bpe, exact_dedup, kd_shards, licenses, mixing, ngram_join, secrets, toxicity,
                            url_reputation, vector_neardup)

SCHEMA = "doc_id long, text string, source string, size string, kept string, node string"
FAKE_KEY = "AKIA" + "Q7" * 8
FAKE_SECRET = "Zk9" + "aB3xY7" * 6


def sample_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=n)) for n in (40, 60, 90, 200, 700)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "two  words", "a b c d e", *base, *base[:2]]
    for text in base * 6:
        changed = text.split()
        for _ in range(rng.randint(1, max(2, len(changed) // 25))):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed))
    return texts + [f"passage {i} " + base[0][:120] + " " + " ".join(rng.choices(words, k=60)) for i in range(25)] + ["x y " * 5000]


TEXTS = sample_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 11 == 0 else f"s{i % 4}", "a", "b", "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, linked):
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i * 3: shingles(t) for i, t in enumerate(TEXTS)}
    similar = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    expected = components(list(sets), similar)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_short_similar_texts_share_signatures():
    rng, hashes = random.Random(4), ngram_join.WordHashes()
    for pair in range(5000):
        words = [f"w{pair}x{i}" for i in range(rng.choice([7, 7, 7, 8, 10, 14, 17, 19, 22]))]
        texts = [" ".join(words), " ".join(words + [f"w{pair}y{i}" for i in range(rng.randint(1, max(1, (len(words) - 4) // 3)))])]
        a, b = map(shingles, texts)
        if 100 * len(a & b) >= 75 * len(a | b):
            signed = [{s for _, own in ngram_join.signatures(ngram_join.shingle_set(t, hashes)) for s in own.tolist()} for t in texts]
            assert signed[0] & signed[1], texts


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i * 3)
    for row in exact_dedup.exact_groups(docs).collect():
        text = TEXTS[row["doc_id"] // 3] or ""
        own = groups[text]
        assert row[1:] == (max(own), len(own), row["doc_id"] == max(own), hashlib.sha256(text.encode()).hexdigest())


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [i * 3 for i in range(len(TEXTS))]
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((TEXTS[r["doc_id"] // 3] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 2 * mixing.BLOCK_WORDS


def test_quotas_follow_the_highest_quotients(spark):
    targets = {"a": 5300.0, "b": 2110.0, "c": 999.0, "d": 40.0, None: 0.0}
    frame = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
    got = {r["source"]: r["quotas"] for r in mixing.block_quotas(frame, 10, 4).collect()}
    for shard in range(4):
        seats = Counter()
        for _ in range(round(sum(targets.values()) / 10 * (shard + 1) / 4)):
            seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
        assert {s: q[shard] for s, q in got.items()} == {s: seats[s] for s in targets}


def test_mixed_documents_hold_what_is_taken(docs, spark):
    taken = sum(r["taken"] for r in mixing.mix_sources(docs).collect())
    mixed = mixing.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == taken


def test_bpe_equals_the_reference_encoder_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for text in ["", "don't  stop\n\n 12½ <|endoftext|>", "𝔘🙂é\u0301 \x1c\x85\u2003x", "ab" * 3000, "\t \n x", "zzzzzzzzzq" * 50]:
        split = byte_bpe.regex.findall(byte_bpe.SPLIT, text)
        assert [i for piece in split for i in byte_bpe.merge_bytes(piece.encode(), ranks)] == encoder.encode_ordinary(text)
    for row in byte_bpe.encode_and_check(docs, ranks).collect():
        text = TEXTS[row["doc_id"] // 3] or ""
        ids = encoder.encode_ordinary(text)
        assert row[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_tokenized_documents_decode_to_their_texts(docs, spark):
    for row in byte_bpe.tokenized_documents(spark, docs, "").collect():
        assert row["decoded_sha256"] == hashlib.sha256((TEXTS[row["doc_id"] // 3] or "").encode()).hexdigest()


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = kd_shards.shard_documents(docs, 3).collect()
    slots, bytes_of, shard_of = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        text = (TEXTS[r["doc_id"] // 3] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        bytes_of[r["shard"]] += r["size"]
        shard_of[text].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(TEXTS)
    assert all(len(s) == 1 for s in shard_of.values())
    assert max(bytes_of.values()) - min(bytes_of.values()) <= max(len((t or "").encode()) for t in TEXTS) + 1


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 12))
    vectors = [(c + rng.normal(0, 0.08, 12)).tolist() for c in centres for _ in range(5)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, vectors[0], vectors[0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = lambda a, b: a in sound and b in sound and len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.95
    near = components([r[0] for r in rows], linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, digest string")
    for r in vector_neardup.near_duplicate_vectors(frame).collect():
        links = sum(linked(r["vec_id"], other) for other in sound if other != r["vec_id"])
        assert r[1:] == (links, near[r["vec_id"]], r["vec_id"] == near[r["vec_id"]])


def test_tree_search_finds_nine_tenths_of_links():
    rng = np.random.default_rng(8)
    base = vector_neardup.unit_rows(rng.standard_normal((4000, 32)))
    near = vector_neardup.unit_rows(base + rng.normal(0, 0.05, base.shape))
    together = np.zeros(len(base), bool)
    for _ in range(vector_neardup.TREES):
        tree = vector_neardup.fit_tree(base, 5, rng)
        leaves = [defaultdict(set), defaultdict(set)]
        for side, vectors in zip(leaves, (base, near)):
            for row, leaf in zip(*vector_neardup.leaves_of(vectors, *tree)):
                side[row].add(leaf)
        together |= [bool(leaves[0][i] & leaves[1][i]) for i in range(len(base))]
    assert together.mean() >= 0.9


def test_certain_secrets_and_linked_parts(spark):
    texts = [None, "", "é secret: token: abcdefgh", "PASSWD = 'hunter22' api-key=123456 token=abc", f"{FAKE_KEY} and {FAKE_SECRET}",
             FAKE_SECRET, f"{FAKE_KEY} " + "far " * 200 + FAKE_SECRET, f"🙂 https://db.example/x {FAKE_SECRET}", "0123456789abcdef" * 2]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    for r in secrets.find_secrets(frame).collect():
        text = texts[r["doc_id"] % len(texts)] or ""
        for kind, (pattern, group, least) in secrets.CERTAIN.items():
            assert [tuple(s) for s in r[kind]] == [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least]
        near = r["doc_id"] % len(texts) in (4, 7)
        assert [text[s["start"]:s["end"]] for s in r["key_part"]] == ([FAKE_SECRET] if near else [])
        assert bool(r["endpoint_part"]) == (r["doc_id"] % len(texts) == 7)


def test_long_keys_and_keys_of_capitals(spark):
    keys = ["aB3xY7+/Qk" * 8 + "Zz90Lm", "MFRGGZDFMZTWQ2LK" * 2, "abcdefghijklmnop" * 3]  # made up for the test
    texts = [f"é {near} {key}== end" for key in keys for near in (FAKE_KEY, "https://store.example/", "nothing")] + [f"{FAKE_KEY} {'-' * 70}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["key_part"]] for r in secrets.find_secrets(frame).collect()}
    assert found == {i: [keys[i // 3]] if i < 9 and i % 3 < 2 else [] for i in range(10)}


def test_a_link_is_no_secret_by_itself(spark):
    link = f"https://site.example/{FAKE_SECRET}"  # made up for the test
    frame = spark.createDataFrame([(0, link), (1, f"{link} https://db.example/")], "doc_id long, text string")
    found = {r["doc_id"]: (len(r["key_part"]), len(r["endpoint_part"])) for r in secrets.find_secrets(frame).collect()}
    assert found == {0: (0, 0), 1: (1, 1)}


def test_urls_and_rules(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/"),
            "http://net": ("net", "", None), "x://b.net/#f": ("b.net", "/", "net/"), "x://notexample.com/de/": ("notexample.com", "/de/", None),
            "x://example.com/de/?a://b": ("example.com", "/de/", "example.com/de/"), "x://y.org/fr/1": ("y.org", "/fr/1", "org/fr/")}
    bad = [(100 + i, "http://bad.example.com/p", 1) for i in range(60)] + [(300 + i, f"http://h{i % 20}.test/p", 0) for i in range(200)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [r[:2] for r in bad], "page_id long, url string")
    outcomes = spark.createDataFrame([(r[0], r[2]) for r in bad] + [(None, 1)], "page_id long, bad int")
    rows = {r["page_id"]: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    for i, expected in enumerate(urls.values()):
        assert rows[i][1:4] == expected
        assert expected[2] is None or rows[i]["verdict"] == url_reputation.RULES[expected[2]]
    assert {rows[r[0]]["verdict"] for r in bad[:60]} == {"block"} and {rows[r[0]]["verdict"] for r in bad[60:]} == {"allow"}


def test_license_notices(spark):
    texts = ["Fine é.\nReleased under the MIT License.", "licensed under the apache license version 2.0", "a license", None, "",
             "This work is kindly licensed under the GNU General Public License, version 3!"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["license"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in licenses.scan_licenses(frame).collect()}
    assert got == {(0, "MIT", "Released under the MIT License"), (1, "Apache-2.0", texts[1]), (5, "GPL-3.0", texts[5][:-1])}


def test_license_texts_and_headers():
    templates = licenses.Templates(licenses.TEMPLATES)
    find = lambda text: [n[0] for n in licenses.find_notices(text, templates, licenses.WordHashes())]
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert find(text) == [name] and find(f"Some words. {text} More words.\n{text}") == [name] * 2
    assert find("Released under an MIT License") == ["MIT"]
    assert find("Released, as ever, under an MIT License") == ["MIT"]
    assert find("Permission is hereby granted to enter the garden, free of charge.") == []


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioustrn", k=5)) for _ in range(200)]

    def text(toxic):
        found = rng.choices(words, k=rng.randint(20, 150))
        return " ".join(found[:-1] + [rng.choice(["blargh", "gnarf"])] + found[-1:] if toxic else found)

    answers = [i % 2 for i in range(500)]
    texts = [text(a) for a in answers]
    network = toxicity.train(texts[:300], answers[:300], steps=150)
    scores, _ = toxicity.score_texts([*texts[300:], None, ""], network, toxicity._Rows(), network.blank())
    assert np.mean((scores[:-2] >= 0.5) == np.array(answers[300:])) >= 0.9
    assert ((scores >= 0) & (scores <= 1)).all() and scores[-1] == scores[-2]


def test_words_of_a_rare_language_have_vectors():
    texts = [f"plain words {i % 7}" for i in range(200)] + ["gnarf words"] * 100 + ["grmpf mots"] * 4
    network = toxicity.train(texts, [0] * 200 + [1] * 104, steps=0)
    assert {"gnarf", "grmpf"} <= set(network.known)


def test_network_gradients():
    rng = np.random.default_rng(2)
    network = toxicity.WindowNetwork(["a", "b"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    table, windows = rng.normal(0, 1, (2, 6, 3 * toxicity.HIDDEN)), rng.integers(0, 6, (4, toxicity.WINDOW))
    trace = []
    network.forward(table, windows, trace)
    to_table, grads = network.backward(table, windows, trace, np.ones(4))
    change = rng.normal(0, 1, table.shape)
    slope = (network.forward(table + 1e-3 * change, windows).sum() - network.forward(table - 1e-3 * change, windows).sum()) / 2e-3
    assert slope == pytest.approx((network.by_way(to_table) * change).sum(), rel=0.02, abs=0.02)


def test_empty_tables(no_docs, spark):
    frames = [ngram_join.near_duplicate_groups(no_docs), exact_dedup.exact_groups(no_docs), mixing.mix_sources(no_docs),
              byte_bpe.encode_and_check(no_docs, byte_bpe.read_ranks()), kd_shards.shard_documents(no_docs), secrets.find_secrets(no_docs),
              licenses.scan_licenses(no_docs), toxicity.toxicity_scores(no_docs, toxicity.WindowNetwork([])),
              vector_neardup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
              url_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, bad int"))]
    for frame in frames:
        assert isinstance(frame.schema, StructType) and frame.count() == 0


def test_pipeline_keeps_columns_and_runs_on_small_tables(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and kept.count() > 0
    assert corpus_pipeline.run(spark, small_dir).count() > 0
