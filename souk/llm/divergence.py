"""How much the sources of a language differ in the words they use.

Every source gets a share for every common word of its language, in billionths. Sources are
compared by those shares, which depend on the word counts alone. So the words are first
reduced to joint tables: how many words occur a times in one source and b times in another.
Each table is a block of a product of a one-hot matrix with its transpose; the matrix has a
row for each word and a column for each count level of each source. The tables are small
however many words there are, and a price for each pair of levels gives the divergence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import staged

SHARE = 1_000_000_000
HELD_TERMS = 400_000    # counts a task holds before it hands them on
BLOCK_SOURCES = 8       # sources in a column block of the one-hot matrix
BLOCK_COLUMNS = 512     # count levels in a column block; blocks with more have their words split

#: A term is a run of ASCII letters and non-ASCII characters; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"
LEVELS = "lang string, left int, left_count long, right int, right_count long, terms long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, docs) in held.items():
            terms = list(found)
            same = [pa.repeat(pa.scalar(v, pa.string()), len(terms)) for v in (lang, source)]
            columns = [*same, pa.array(terms, pa.binary()).cast(pa.string()),
                       pa.array(found.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            found, docs = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(TERM_BYTES).split()
            found.update(terms)
            docs.update(set(terms))
        if sum(len(found) for found, _ in held.values()) > HELD_TERMS:
            yield from hand_on()
    yield from hand_on()


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least min_docs documents of their lang: lang, term, total, and counts, an
    array of (source, n) of the sources that have it."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    partial = docs.select("lang", "source", text).mapInArrow(_count_terms, COUNTS)
    per_source = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
                  .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def language_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per lang: its sources in order, the size of each (occurrences of common
    terms), its own size, and its number of common terms."""
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size"])
    listed = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("s"), F.sum("size").alias("lang_size"))
    known = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return (listed.join(known, "lang", "left").fillna(0, ["n_terms"])
            .select("lang", F.col("s.source").alias("sources"), F.col("s.size").alias("sizes"), "lang_size", "n_terms"))


def _one_hot(counts: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns for every (source, count level), with the source and level of each."""
    levels, places = zip(*(np.unique(column, return_inverse=True) for column in counts.T))
    starts = np.cumsum([0] + [len(v) for v in levels])
    hot = np.zeros((len(counts), starts[-1]), np.float32)
    for start, place in zip(starts, places):
        hot[np.arange(len(counts)), start + place] = 1
    return hot, np.repeat(np.arange(first, first + len(levels)), [len(v) for v in levels]), np.concatenate(levels)


def _joint_tables(counts: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Columns of the joint tables of all pairs of sources over some terms; counts has a row
    for each term and a column for each source."""
    blocks = [_one_hot(counts[:, i:i + BLOCK_SOURCES], i) for i in range(0, counts.shape[1], BLOCK_SOURCES)]
    if len(counts) > 1 and max(b[0].shape[1] for b in blocks) > BLOCK_COLUMNS:
        half = len(counts) // 2
        yield from _joint_tables(counts[:half])
        yield from _joint_tables(counts[half:])
        return
    for i, (left, left_source, left_level) in enumerate(blocks):
        for right, right_source, right_level in blocks[i:]:
            joint = left.T @ right  # exact: whole numbers below 2 ** 24
            x, y = np.nonzero(joint)
            once = left_source[x] < right_source[y]
            x, y = x[once], y[once]
            yield [left_source[x], left_level[x], right_source[y], right_level[y], joint[x, y]]


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        starts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            counts = batch["counts"].slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
            for table in _joint_tables(counts):
                columns = [pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(table, types)]
                lang = pa.repeat(pa.scalar(langs[start], pa.string()), len(table[0]))
                yield pa.RecordBatch.from_arrays([lang, *columns], ["lang", "left", "left_count", "right", "right_count", "terms"])


def joint_levels(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """For all pairs of sources of a lang (as places in its list, left before right): the
    number of terms that occur left_count times in the one and right_count times in the
    other. A row may be one part of the number; the parts add up."""
    counts = F.map_from_entries("counts")
    aligned = terms.join(totals, "lang").select(
        "lang", "total", F.transform("sources", lambda s: F.coalesce(F.try_element_at(counts, s), F.lit(0).cast("long"))).alias("counts"))
    # Terms of like frequency together have few count levels, so their products are small.
    return aligned.sortWithinPartitions("lang", "total").select("lang", "counts").mapInArrow(_multiply, LEVELS)


def share(count: Column, size: Column, n_terms: Column) -> Column:
    """A term's share of a source in billionths, with one occurrence added to every term."""
    part = F.lit(SHARE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", part, (size + n_terms).cast("decimal(19,0)")) + 1


def excess(p: Column, q: Column) -> Column:
    """Squared difference of the shares p and q, over q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for every source of every lang, the lang's other sources by how differently
    they use its common terms, and the terms that the source overuses most.

    Input columns text, lang, source; others are ignored and nulls count as empty. Returns
    lang, source, part (`pair` or `term`), item (the other source, or the term), value and
    rank. A pair's value is the excess summed over all common terms, 0 if there are none; all
    pairs are listed. A term's value is its excess over its share in the lang; the top_terms
    highest are listed. Ties go by item. A source without terms is compared like any other.
    """
    named = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    terms = staged(common_terms(named, min_docs), "terms")
    totals = staged(language_totals(named, terms), "term-totals")

    def share_in(place: str, count: str) -> Column:
        return share(F.col(count), F.get("sizes", F.col(place)), F.col("n_terms"))

    levels = (joint_levels(terms, totals).join(totals, "lang")
              .withColumn("p", share_in("left", "left_count")).withColumn("q", share_in("right", "right_count")))

    def side(source: str, other: str, value: Column) -> Column:
        priced = F.col("terms").cast("decimal(19,0)") * value.cast("decimal(19,0)")
        return F.struct(F.get("sources", F.col(source)).alias("source"), F.get("sources", F.col(other)).alias("item"), priced.alias("value"))

    both = F.array(side("left", "right", excess(F.col("p"), F.col("q"))), side("right", "left", excess(F.col("q"), F.col("p"))))
    pairs = levels.select("lang", F.inline(both)).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    without_terms = (totals.where("n_terms = 0").select("lang", "sources", F.explode("sources").alias("source"))
                     .select("lang", "source", F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value")).where("source <> item"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked_pairs = pairs.unionByName(without_terms).withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))

    own = F.get("sizes", (F.array_position("sources", F.col("source")) - 1).cast("int"))
    overused = (terms.select("lang", "term", "total", F.inline("counts")).join(totals, "lang")
                .withColumn("p", share(F.col("n"), own, F.col("n_terms"))).withColumn("q", share(F.col("total"), F.col("lang_size"), F.col("n_terms")))
                .where("p > q").select("lang", "source", F.col("term").alias("item"), excess(F.col("p"), F.col("q")).alias("value")))
    ranked_terms = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return ranked_pairs.unionByName(ranked_terms).select("lang", "source", "part", "item", "value", "rank")
