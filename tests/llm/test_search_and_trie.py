"""Searches and the prefix trie against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import prefix_trie as trie
from ledgerline.llm import top_products as products
from ledgerline.llm.ranked_search import search_documents

VECTORS = "vec_id long, embedding array<double>, length string, score string"


def _vectors(rng, kind):
    if kind == "directions":
        centres = rng.normal(size=(12, 8))
        rows = [(c := centres[i % 12] + rng.normal(size=8) * 0.1) / np.linalg.norm(c) for i in range(300)]
    elif kind == "lengths":
        rows = [rng.normal(size=8) * rng.exponential() ** 3 for _ in range(300)]
    else:
        rows = [-np.abs(rng.normal(size=8)) * (-1) ** (i == 0) for i in range(40)]
    return [r.tolist() for r in rows]


@pytest.mark.parametrize("kind", ["directions", "lengths", "opposite"])
def test_top_products_match_brute_force(spark, monkeypatch, kind):
    for name, rows in (("BUCKET_ROWS", 40), ("QUERY_ROWS", 15), ("FIRST_ROWS", 20)):
        monkeypatch.setattr(products, name, rows)
    vectors = _vectors(np.random.default_rng(2), kind)
    vectors += [vectors[0]] * 7 + [[0.0] * 8, None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 1.0]]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], VECTORS)
    whole = df.withColumn("embedding", products.whole_numbers(F.col("embedding"), 256))
    queries = whole.where("vec_id % 5 = 0")
    found = products.top_products(queries.union(queries.limit(2)), whole).collect()
    plain = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors) if v and None not in v and all(map(math.isfinite, v))}
    expected = []
    for q in (i for i in plain if i % 5 == 0):
        scores = [(-sum(a * b for a, b in zip(plain[q], v, strict=True)), i) for i, v in plain.items() if i != q and len(v) == len(plain[q])]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, found)) == expected
    assert products.top_products(queries.where("false"), whole).count() == products.top_products(queries, whole.where("false")).count() == 0


def _rank(docs, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(words(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    held, total = Counter(t for c in counts.values() for t in c), sum(c.total() for c in counts.values())
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * len(counts) // total
            each = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            scores.append((-sum(each(t) for t in words(text) if c[t]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out)


@pytest.mark.parametrize("batch_terms", [10, 100_000])
def test_ranked_search_matches_brute_force(spark, batch_terms):
    rng = random.Random(4)
    word = lambda: f"{'Wé' if rng.random() < 0.2 else 'w'}{int(rng.paretovariate(0.6)) % 400}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(400)]
    texts += [None, "", "?!", texts[0], texts[0], "w1 " * 400_000, "ÀB-c_d\x00e"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, item_id string, rank string").repartition(5)
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(25)] + [(90, None), (91, "!"), (92, "unheard"), (93, "Àb C D e")]
    searched = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search_documents(docs, searched, k=6, short_share=0.05, batch_terms=batch_terms).collect()
    assert sorted(map(tuple, found)) == _rank(enumerate(texts), items, 6)
    assert search_documents(docs.where("false"), searched).count() == search_documents(docs, searched.where("false")).count() == 0


def _trie(conversations):
    nodes = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        out.append((min(members), len(node), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "SPAN_ROWS", 2)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    rng = random.Random(5)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["", "a b", "c"])) for _ in range(rng.choice([0, 1, 2, 5, 7]))] for i in range(60)}
    long = [("user", f"w {i % 3}") for i in range(50)]
    conversations |= {100 + i: long[: 50 - i % 4] for i in range(12)} | {200 + i: [("user", "same words")] for i in range(30)}
    rows = [(i, k or None, *(t or None for t in turn), "x") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, trie.prefix_trie(turns, ids).collect()), key=str) == _trie(conversations)
    assert trie.prefix_trie(turns.where("false")).count() == 0


def test_prefix_trie_keeps_repeated_turns(spark):
    rows = [(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a"), (2, None, "user", "b")]
    found = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, found), key=str) == _trie({1: [("user", "a")] * 2, 2: [("user", "b"), ("user", "a")]})
