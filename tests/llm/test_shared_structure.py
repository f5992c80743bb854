"""Divergence of sources, the trie of conversation prefixes and the search for the highest
products, against plain-Python versions. All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from souk.llm import divergence, prefix_trie, top_products

DOCS = "text string, lang string, source string, item string, value long, part string"
TURNS = "conv_id long, turn long, role string, text string, node string, depth long, turns string"


def divergences(rows, min_docs, top_terms):
    pattern = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = pattern.findall((text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for code, s in counts if code == lang]
        sizes = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 1) // (sizes[s] + len(kept)) for t in kept} for s in sources}
        overall = {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in sources) + 1) // (sum(sizes.values()) + len(kept)) for t in kept}
        for s in sources:
            pairs = [(sum((share[s][t] - share[r][t]) ** 2 // share[r][t] for t in kept), r) for r in sources if r != s]
            terms = [((share[s][t] - overall[t]) ** 2 // overall[t], t) for t in kept if counts[lang, s][t] and share[s][t] > overall[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(items, key=lambda v: (-v[0], v[1].encode()))[:limit]
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergence_of_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 12)  # so that words and sources are split into blocks
    made = random.Random(7)
    vocabulary = [w + s for w in ("ab", "Zé", "字", "q", "ÀB", "x" * 300) for s in "abcdefgh"]
    rows = [(" ".join(made.choices(vocabulary, weights=range(1, 49), k=made.choice([0, 3, 40, 400]))), lang, f"s{made.randint(0, 11)}", "i", 1, "p")
            for lang in ("en", "fr") for _ in range(120)]
    rows += [rows[0]] * 3 + [(None, None, None, None, None, None), ("12 34 _", "", "only digits", "", 0, ""), ("rare", "xx", "b", "", 0, ""), ("", "xx", None, "", 0, "")]
    table = spark.createDataFrame(rows, DOCS)
    for min_docs, top_terms in ((3, 200), (20, 5)):
        found = divergence.source_divergence(table, min_docs, top_terms).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == divergences(rows, min_docs, top_terms)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def trie(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(listed)) for c, listed in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            below[node[:-1]].append(node)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == n).encode()).hexdigest()) for n, m in members.items()}


def test_trie_of_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HOT_PARENTS", 20)
    made = random.Random(11)
    rows = []
    for c in range(300):
        length = made.choice([1, 2, 7, 8, 9, 16, 17, 40]) if c % 3 else 8  # a third of them are equal
        rows += [(c * 1000, i, "user", "é" * made.choice([0, 1, 1, 1, 2]) if c % 3 else "same", "n", 0, "t") for i in range(length)]
    rows += [(7, None, None, None, "n", 0, "t"), (7, 1, "a", "b:" * 50_000, "n", 0, "t"), (7, 1, "a", "b", "n", 0, "t"), (7, 1, "a", "b", "n", 0, "t"), (None, 1, "a", "b", "n", 0, "t")]
    table = spark.createDataFrame(rows, TURNS)
    found = prefix_trie.summarize_trie(prefix_trie.gather_turns(table)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == trie(rows)
    assert prefix_trie.summarize_trie(prefix_trie.gather_turns(table.limit(0))).count() == 0


def test_conversations_without_turns_end_in_the_root(spark):
    table = spark.createDataFrame([(3, None), (1, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    (root,) = prefix_trie.summarize_trie(table).collect()
    assert tuple(root) == (1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())


def test_highest_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_QUERIES", 150)
    monkeypatch.setattr(top_products, "BUCKET_VECTORS", 16)
    made = np.random.default_rng(5)
    centres = made.integers(-60, 60, (6, 12))
    vectors = [(centres[i % 6] + made.integers(-4, 5, 12)) * made.integers(0, 4) for i in range(900)]
    rows = [(i, [float(x) for x in v], 1, 1.0) for i, v in enumerate(vectors)] + [(900 + i, [1.0, 5.0] * 6, 1, 1.0) for i in range(200)]
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    # Left out: no vector, a missing or an endless component, no id. The short vector ends in zeros.
    rows += [(2000, None, 1, 1.0), (2001, [1.0, None], 1, 1.0), (2002, [float("inf")] * 12, 1, 1.0), (2003, [float("nan")] * 12, 1, 1.0), (None, [9.0] * 12, 1, 1.0), (1500, [300.0], 1, 1.0)]
    ids, matrix = np.append(ids, 1500), np.vstack([matrix, [300.0] + [0.0] * 11])
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, part int, length double")
    found = top_products.top_products(table.where("vec_id % 3 = 0"), table, 10).collect()
    expected = set()
    for i in np.flatnonzero(ids % 3 == 0):
        products = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -products)) if j != i][:10]
        expected |= {(int(ids[i]), rank, int(ids[j]), float(products[j])) for rank, j in enumerate(best, 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    few = table.where("vec_id < 3")
    assert top_products.top_products(few, few, 10).count() == 6
    assert top_products.top_products(table.limit(0), table, 10).count() == top_products.top_products(few, table.limit(0), 10).count() == 0
