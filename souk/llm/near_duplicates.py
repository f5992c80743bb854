"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Every text gets a signature of SLOTS MinHash values, of which a few bits are kept. The
signature is split into CHUNKS chunks. If two signatures differ in fewer than
CHUNKS * (ERRORS + 1) slots, some chunk differs in at most ERRORS slots (pigeonhole), so
each text is indexed under every chunk with every choice of ERRORS slots left out. Texts
that meet under no key are further apart than that.

Pairs that meet are screened by size, signature and parity, and confirmed on their full
shingle sets. The parity of a set tells for each of PARITY_BITS bins whether it holds an odd
number of the set's shingles. Two parities never differ in more bits than the sets in
shingles, so this screen loses no link. A group of copies is never expanded into all pairs: texts with equal sets stand as
one, then each text is compared with a hub of its keys, and after joining what that
links, only texts that still lie in different components are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import staged
from souk.llm.words import SHINGLE_WORDS
from souk.operators.graph import linked_components

CHUNKS, CHUNK_SLOTS, ERRORS = 12, 5, 1
SLOTS = CHUNKS * CHUNK_SLOTS
KEY_BITS = 16        # of each MinHash value, in index keys
SCREEN_BITS = 4      # of each MinHash value, in the signature comparison
LANES = 4            # longs that hold the screening signature
PARITY_BITS = 1024   # tells apart texts of up to some 2,000 words; the signature also longer ones
PERCENT = 75         # least Jaccard similarity of a link
# A slot agrees with the similarity's chance. At 75 % a pair of 60 slots has 14 different
# ones on average; more than 30 happens less than once in a million pairs.
MOST_DIFFERENT = 30


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text in lower case (A-Z).
    A text of fewer words is one shingle; a text without words, or null, has none."""
    found = (text or "").encode().lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    run = min(SHINGLE_WORDS, len(words))
    if not run:
        return words
    out = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[i:len(words) - run + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out)


def _lists(values: np.ndarray, rows: int) -> pa.ListArray:
    """The values cut into `rows` lists of equal length."""
    return pa.ListArray.from_arrays(pa.array(np.linspace(0, len(values), rows + 1, dtype=np.int32)), pa.array(values))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, same (a 128-bit hash of the shingle set), slots (array<int>)
    and parity (array<long>)."""
    rng = np.random.Generator(np.random.PCG64(5))
    factors, shifts = rng.integers(0, 1 << 32, (2, SLOTS), np.uint32)
    factors |= np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                sets = [shingle_set(t) for t in some.column(1).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                slots = np.zeros((len(sets), SLOTS), np.uint32)
                odd = np.zeros(len(sets) * PARITY_BITS, np.int64)
                if full.any():
                    joined = np.concatenate(sets)
                    bins = (joined % np.uint64(PARITY_BITS)).astype(np.int64) + np.repeat(np.arange(len(sets)) * PARITY_BITS, sizes)
                    odd = np.bincount(bins, minlength=len(odd)) & 1
                    hashes = (joined >> np.uint64(32)).astype(np.uint32)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for k in range(SLOTS):
                        slots[full, k] = np.minimum.reduceat(hashes * factors[k] + shifts[k], starts)
                    slots = (slots * np.uint32(0x9E3779B1)) >> np.uint32(32 - KEY_BITS)
                parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes, pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     _lists(slots.reshape(-1).astype(np.int32), len(sets)), _lists(parity, len(sets))],
                    names=["doc_id", "n_shingles", "same", "slots", "parity"])
    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, same binary, slots array<int>, parity array<long>")


def index_keys(slots: str = "slots") -> Column:
    """One key for each chunk and each choice of ERRORS of its slots to leave out."""
    keys = []
    for chunk in range(CHUNKS):
        own = range(chunk * CHUNK_SLOTS, (chunk + 1) * CHUNK_SLOTS)
        for left_out in combinations(own, ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *[F.get(slots, F.lit(i)) for i in own if i not in left_out]))
    return F.array(*keys)


def _screen(slots: str = "slots") -> list[Column]:
    """The low bits of all slots, packed into longs."""
    per, low = SLOTS // LANES, (1 << SCREEN_BITS) - 1
    packed = []
    for lane in range(LANES):
        bits = F.lit(0).cast("long")
        for i in range(per):
            bits = bits.bitwiseOR(F.shiftleft(F.get(slots, F.lit(lane * per + i)).bitwiseAND(low).cast("long"), SCREEN_BITS * i))
        packed.append(bits.alias(f"s{lane}"))
    return packed


def _may_link(a: str, b: str) -> Column:
    """Neither the sizes nor the signatures nor the parities rule a link out."""
    ones = sum(1 << (SCREEN_BITS * i) for i in range(SLOTS // LANES))
    different = F.lit(0)
    for lane in range(LANES):
        x = F.col(f"{a}.s{lane}").bitwiseXOR(F.col(f"{b}.s{lane}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different = different + F.bit_count(x.bitwiseAND(F.lit(ones)))
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    odd = F.lit(0)
    for i in range(PARITY_BITS // 64):
        odd = odd + F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i))))
    # At a similarity of p % sets of n and m shingles differ in (n + m) * (100 - p) / (100 + p) of them.
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (different <= MOST_DIFFERENT)
            & (odd * (100 + PERCENT) <= (n + m) * (100 - PERCENT)))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for text, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if other != hub:
                    hub, hub_set = other, shingle_set(other)
                own = shingle_set(text)
                shared = len(np.intersect1d(own, hub_set, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(own) + len(hub_set) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents with a Jaccard similarity of 0.75 or more are linked, and component_id is the
    smallest doc_id that links lead to. kept marks that document, one for each component.
    Documents without words are linked with nothing, nor are rows without doc_id, which
    are kept with a null component. doc_id identifies a row; further columns are ignored.
    """
    signed = staged(signatures(docs), "signatures")
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
               .agg(F.min("doc_id").alias("rep")))
    reps = staged(signed.join(classes.withColumnRenamed("same", "of"), (F.col("same") == F.col("of")) & (F.col("doc_id") == F.col("rep")))
                  .select("doc_id", "n_shingles", *_screen(), "parity", index_keys().alias("keys")), "representatives")
    posts = reps.select(F.explode("keys").alias("key"), "doc_id")
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = staged(posts.join(shared, "key"), "index")
    # A text that meets many others is central to its group: it links more of them than a random one.
    central = met.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    hubs = met.join(central, "doc_id").groupBy("key").agg(F.max(F.struct("meets", "doc_id")).alias("h")).select("key", "h.doc_id")
    met = staged(met.drop("n").join(hubs.withColumnRenamed("doc_id", "hub"), "key"), "hubs")
    sides = reps.drop("keys")

    pairs = met.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).groupBy("a", "b").count()
    screened = (pairs.join(sides.alias("x"), F.col("a") == F.col("x.doc_id")).join(sides.alias("y"), F.col("b") == F.col("y.doc_id"))
                .where(_may_link("x", "y")))
    nearest = screened.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    texts = docs.select("doc_id", "text")
    links = staged(confirmed(nearest, texts), "links")
    first = linked_components(links)

    label = first.withColumnRenamed("id", "member")
    placed = (met.join(label, F.col("doc_id") == F.col("member"), "left").drop("member")
              .withColumn("c", F.coalesce("component", "doc_id")).drop("component")
              .join(label, F.col("hub") == F.col("member"), "left")
              .select("key", "doc_id", "c", (F.col("c") == F.coalesce("component", "hub")).alias("home")))
    away = staged(placed.where(~F.col("home")).join(reps, "doc_id"), "unjoined")
    around = placed.join(away.select("key").distinct(), "key", "left_semi").join(reps, "doc_id")
    first_met = F.get(F.array_intersect("x.keys", "y.keys"), F.lit(0))  # a pair is made under one of its common keys
    rest = (away.alias("x").join(around.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.c") != F.col("y.c"))
                                 & (F.col("y.home") | (F.col("x.doc_id") < F.col("y.doc_id"))) & _may_link("x", "y")
                                 & (F.col("x.key") == first_met))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    more = staged(confirmed(staged(rest, "pairs"), texts), "links")
    found = first.select(F.col("id").alias("a"), F.col("component").alias("b"))
    component = linked_components(found.unionByName(more)).withColumnRenamed("id", "rep")

    classed = classes.join(component, "rep", "left").select(F.col("same").alias("of"), F.coalesce("component", "rep").alias("component"))
    alone = F.col("n_shingles") == 0
    return (signed.drop("slots", "parity").join(classed, F.col("same") == F.col("of"), "left")
            .withColumn("component_id", F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
