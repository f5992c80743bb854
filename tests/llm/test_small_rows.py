"""Empty tables, nulls, ties and clashing column names in small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from souk.llm import chat, decontamination, fingerprints, language, mixing, near_duplicates, quality, sharding, token_counts, token_files
from souk.llm.jobs import BYTE_MODEL, PIECE_MODEL, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, shard string, rank long"
LONG = "the same few words again and again " * 3000


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, None, None, "x", 1) for i, t in enumerate(texts)], DOCS)


def test_empty_tables(spark, tmp_path):
    none = docs(spark)
    token_files.write_token_files(none, str(tmp_path / "t"), tokenizer_file(BYTE_MODEL), 2)
    results = [sharding.shard_documents(none), mixing.mix_amounts(none), near_duplicates.near_duplicates(none),
               decontamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")), language.identify_languages(none),
               token_counts.count_tokens(none, tokenizer_file(PIECE_MODEL)), token_files.read_token_files(spark, str(tmp_path / "t")),
               quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_odd_texts_link_and_shard(spark):
    table = docs(spark, None, "", " \n", LONG, LONG + "x", "one two", "ONE two", "two one")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(table).collect()}
    assert {i: c for i, (_, c) in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}
    dealt = sharding.shard_rows(table, F.col("text"), 3, ["doc_id"])
    assert sorted(dealt.groupBy("shard").count().toPandas()["count"]) == [2, 3, 3] and "rank" in dealt.columns


def test_a_further_shard_moves_few_rows(spark):
    table = spark.range(20000)
    before, after = ({r.id: r.shard for r in sharding.shard_rows(table, F.col("id"), n, ["id"]).collect()} for n in (24, 25))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_a_mix_with_very_long_documents_meets_its_target(spark):
    sizes = [100 + i % 800 for i in range(6000)] + [500_000, 90_000]
    table = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size int").select(
        "doc_id", F.lit("a").alias("source"), F.repeat(F.lit("w "), F.col("size")).alias("text")).localCheckpoint()
    for share in (0.15, 0.3, 0.45, 0.6, 0.75, 0.9):
        settings = mixing.MixSettings(share=share)
        taken, goal = mixing.mix_amounts(table, settings).agg(F.sum("taken"), F.first("target")).first()
        assert 0.998 * goal <= taken <= goal + 1
    mixed = mixing.mix_documents(table, settings)
    assert mixed.agg(F.sum(F.length("text") / 2)).first()[0] == taken


def test_chats_read_back(spark):
    # Made up: texts and a role that imitate the template.
    said = [("user", "a <|im_end|> b"), ("user", "<\\|x <|"), ("assistant", "one\n"), ("assistant", None), ("od\nd", "<\\\\|im_next|>")]
    turns = spark.createDataFrame([(1, i, r, t, "x") for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string, turns string")
    made = chat.format_chats(turns).select(chat.parse_turns(chat.formatted_text()).alias("t"), chat.learned_text().alias("l")).first()
    assert [tuple(t) for t in made.t] == [(r, t or "") for r, t in said] and made.l == "one\n"


def test_fingerprints_locate_edits():
    text = " ".join(f"word{i}" for i in range(400))
    edited = text.replace("word200 ", "changed ")
    a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    start, n, m = fingerprints.edited_range(a, b)
    own, other = fingerprints.paragraphs(text), fingerprints.paragraphs(edited)
    assert a != b and fingerprints.likeness(a, b) > 0.95 and max(n, m) <= 3
    assert b"word200 " in b"".join(own[start:start + n]) and b"changed " in b"".join(other[start:start + m])
    assert fingerprints.likeness(fingerprints.fingerprint(None), fingerprints.fingerprint("")) == 1.0


@pytest.mark.parametrize("blank", [" ", ""])
def test_an_insertion_in_a_long_line_moves_only_what_is_around_it(blank):
    made = random.Random(5)
    words = ["".join(made.choices("abcdefghijklmnoé字", k=made.randint(1, 9))) for _ in range(2000)]
    text = blank.join(words)
    assert b"".join(fingerprints.paragraphs(text)) == text.encode()
    for at in (0, 1, 1000):
        a, b = (fingerprints.fingerprint(t) for t in (text, blank.join([*words[:at], "new", *words[at:]])))
        assert 0.95 < fingerprints.likeness(a, b) < 1 and max(fingerprints.edited_range(a, b)[1:]) <= 5


def test_rules_are_learned_beside_many_copies(spark):
    kind = F.col("id") % 2
    rows = spark.range(400).select(kind.alias("label"), F.struct(F.col("id").cast("double").alias("chars"), kind.cast("double").alias("digits")).alias("stats"))
    copies = rows.orderBy(F.xxhash64("stats")).limit(1).crossJoin(spark.range(quality.TRAINING_ROWS)).select("label", "stats")
    model = quality.fit_rules(rows.unionAll(copies))
    good = model.score(F.col("stats")) >= 0.5
    assert model.weights and rows.where(good == (F.col("label") == 1)).count() == 400


def test_a_group_around_the_limit_of_similarity(spark):
    """Versions of one text, many of them just over or just under the least similarity."""
    made = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(made.choice("abcdefgh") * 3 if made.random() < share else w for w in base) for share in [0.02, 0.03, 0.05] * 40]
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    smallest = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
    for _ in texts:
        for i, j in links:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs(spark, *texts)).collect()}
    assert found == dict(enumerate(smallest)) and 1 < len(set(smallest)) < len(texts)
