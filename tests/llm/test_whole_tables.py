"""The jobs over whole tables against plain-Python versions, also on tables with nulls and
repeated rows."""

import os
import zlib
from collections import Counter, defaultdict

import pytest

from souk.llm import jobs, mixing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in jobs.table(spark, folder, "documents").collect()}


def rows(df, docs):
    found = df.collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    return {r.doc_id: r for r in found}


def words(text):
    return (text or "").encode().split()


def shingles(text):
    w = [x.lower() for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_shards(spark, folder, docs):
    found = rows(jobs.shard_documents(spark, folder), docs)
    slots = defaultdict(list)
    for i, r in found.items():
        data = (docs[i].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts(spark, folder, docs):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))
    for i, r in rows(jobs.count_tokens(spark, folder), docs).items():
        text = docs[i].text or ""
        n = len(model.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)


def test_token_files(spark, folder, docs):
    import numpy as np
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_MODEL))
    found, start = rows(jobs.write_token_ids(spark, folder), docs), 0
    for i in sorted(docs):
        ids = tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids + [2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_mix(spark, folder, docs):
    found = rows(jobs.mix_sources(spark, folder), docs)
    sizes, taken = Counter(), Counter()
    for i, r in found.items():
        assert r.size == len(words(docs[i].text)) and 0 <= r.taken <= 2 * r.size
        sizes[docs[i].source] += r.size
        taken[docs[i].source] += r.taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    goals = dict(zip(order, mixing.targets([sizes[s] for s in order], mixing.MixSettings())))
    assert sum(goals.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for i, r in found.items():
        assert r.source_size == sizes[docs[i].source] and r.target == pytest.approx(goals[docs[i].source])
    assert sum(abs(taken[s] - goals[s]) for s in order) <= 0.02 * sum(goals.values())
    assert found == rows(jobs.mix_sources(spark, folder), docs)


def test_near_duplicates(spark, folder, docs):
    sets = {i: shingles(d.text) for i, d in docs.items()}
    home = {i: i for i in docs}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i
    ids = [i for i in sorted(docs) if sets[i]]
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) >= 75 * max(len(x), len(y)):
                shared = len(x & y)
                if 100 * shared >= 75 * (len(x) + len(y) - shared):
                    a_root, b_root = sorted((root(a), root(b)))
                    home[b_root] = a_root
    for i, r in rows(jobs.find_near_duplicates(spark, folder), docs).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), root(i), root(i) == i)


def test_leaks(spark, folder, docs):
    assert all(len(words(item.text)) >= 5 for item in jobs.table(spark, folder, "benchmark").collect() if words(item.text))
    held = {i: shingles((d.text or "").lower()) for i, d in docs.items()}
    expected = {}
    for item in jobs.table(spark, folder, "benchmark").collect():
        own = shingles((item.text or "").lower())
        for i, s in held.items():
            if own and len(own & s) >= 0.75 * len(own):
                expected[i, item.item_id] = (len(own & s), len(own))
    found = jobs.find_benchmark_leaks(spark, folder).collect()
    assert {(r.doc_id, r.item_id): (r.shared_shingles, r.item_shingles) for r in found} == expected and expected
    assert len(found) == len(expected)


def test_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r for r in jobs.table(spark, folder, "documents").collect()}
    held = [(r.lang_pred, known[r.doc_id].lang) for r in jobs.identify_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 200 and sum(a == b for a, b in held) >= 0.97 * len(held)


def test_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect()}
    scored = jobs.score_quality(spark, folder).collect()
    held = [(r.predicted, labels[r.doc_id]) for r in scored if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert len(held) > 50 and sum(a == b for a, b in held) >= 0.95 * len(held)


def test_tokenizer_folder_is_named(monkeypatch):
    monkeypatch.setitem(os.environ, "TOKENIZER_DIR", "/models")
    assert jobs.tokenizer_file("m") == "/models/m"
