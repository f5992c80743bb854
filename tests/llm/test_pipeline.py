"""The whole pipeline, and its stages on odd tables. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import decontamination, language
from souk.llm.jobs import table

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, label string, target string, draws int, "
           "stats string, size int, shard string, hash int, leak_id int, kept string")


def words(n, seed):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, "x", "x", 7, "x", 1, "x", 1, 1, "x") for i, t, s in rows], COLUMNS)


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(20, "item")), (2, "two words"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_whole_pipeline(spark, data_root):
    d = f"{data_root}/odd"
    known = table(spark, d, "documents")
    rows = corpus_pipeline.run(spark, d)
    assert rows.columns == [*known.columns, "shard", "slot"]
    found = rows.collect()
    assert found and {r.text for r in found} <= {r.text for r in known.select("text").collect()}
    sizes = sorted(r["count"] for r in rows.groupBy("shard").count().collect())
    assert sizes[-1] - sizes[0] <= 1
    assert decontamination.find_leaks(rows.select(*known.columns), table(spark, d, "benchmark")).isEmpty()


def test_copies_with_and_without_ids(spark, folder):
    text, near = words(80, 1), words(80, 1) + " more"
    rows = [(None, text, "a"), (None, text, "b"), (5, near, "a"), (3, text, "a"), (3, text, "a"), (None, words(80, 2), "a"),
            (None, words(80, 2), "a"), (9, None, "a"), (8, "", "a"), (7, words(80, 3), None)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), folder)
    assert left.columns == docs(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(3, text), (0, words(80, 2)), (9, ""), (8, ""), (7, words(80, 3))])


def test_leaks_with_and_without_ids(spark, folder):
    leak = f"{words(30, 5)} {words(20, 'item')} {words(30, 6)}"
    rows = [(None, leak, "a"), (4, leak, "a"), (4, words(50, 7), "a"), (None, words(50, 8), "a"), (6, "so Two Words here " + words(9, 1), "a"), (2, None, "a")]
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs(spark, rows), folder)
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(4, words(50, 7)), (0, words(50, 8)), (2, "")])


def test_other_stages_keep_all_columns(spark, folder):
    table = docs(spark, [(i, words(30 + i, i), "ab"[i % 2]) for i in range(80)] + [(None, None, None)])
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.mix_to_weights):
        out = stage(spark, table, folder)
        assert out.columns == table.columns and set(out.collect()) <= set(table.collect()) and out.count() > 0
        assert stage(spark, table.limit(0), folder).count() == 0


@pytest.mark.parametrize("containment", [0.3, 0.5, 0.75, 1.0])
def test_no_leak_is_missed_at_any_containment(spark, containment):
    made = random.Random(4)
    items = {i: words(n, f"i{i}") for i, n in enumerate([1, 3, 4, 5, 6, 12, 20, 40, 70, 200])}
    texts = []
    for i in range(300):
        item = items[i % 10].split()
        start = made.randint(0, len(item) - 1)
        part = item[start:start + max(1, round(len(item) * made.random()))] if i % 3 else item
        texts.append(f"{words(made.randint(0, 40), i)} {' '.join(part)} {words(made.randint(0, 40), -i)}")

    def runs(text, n):
        w = text.lower().split()
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    expected = set()
    for d, text in enumerate(texts):
        for i, item in items.items():
            n = min(5, len(item.split()))
            if len(runs(item, n) & runs(text, n)) >= containment * len(runs(item, n)):
                expected.add((d, i))
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"), containment)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_texts_without_letters_have_no_language(spark):
    learned = spark.createDataFrame([("abc def " * 400 + str(i), lang) for i in range(5) for lang in ("x", "y")], "text string, lang string")
    assert set(language.dictionaries(learned.union(learned))) == {"x", "y"} and language.dictionaries(learned.limit(0)) == {}
    rows = spark.createDataFrame(enumerate(["½² ①", "12", None, "", "a"]), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(rows, {"x": b"abc " * 50, "y": b"def " * 50}).collect()}
    assert [found[i] for i in range(4)] == ["und"] * 4 and found[4] in ("x", "y")
