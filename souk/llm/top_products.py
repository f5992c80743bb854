"""Exact search for the vectors with the highest inner products.

Each task compares a block of queries with a stripe of the vectors, longest first. Vectors of
like length form a bucket. A query's k-th best product so far, over its own and the bucket's
greatest length, is the cosine that a vector of the bucket must reach:

- above 1 no vector can, and the query skips the bucket;
- a high cosine confines each coordinate of a vector to a narrow range around the query's,
  so only vectors within the ranges of its largest coordinates are multiplied;
- below that, the query is multiplied with all vectors long enough to reach its k-th best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 4096
STRIPE_VECTORS = 1_000_000
LEAST_STRIPES = 16
BUCKET_VECTORS = 2048
BUCKET_SPREAD = 0.9       # shortest over longest vector of a bucket
SHARP_COSINE = 0.85       # from here on coordinates are compared first
COORDINATES = 3
SLACK = 1e-9              # lengths and cosines are rounded; products are not

FOUND = "query_id long, vec_id long, score double"


class Block:
    """The queries of one task with their k best vectors so far."""

    def __init__(self, k: int):
        self.k, self.parts = k, []
        self.ids = self.vectors = None
        self.row, self.score, self.found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.parts.append((ids, vectors))

    def start(self) -> None:
        """Called once all queries are in."""
        width = max(v.shape[1] for _, v in self.parts)
        self.ids = np.concatenate([i for i, _ in self.parts])
        self.vectors = np.concatenate([fit(v, width) for _, v in self.parts])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.least = np.full(len(self.ids), -np.inf)
        units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(units), axis=1)[:, :COORDINATES]
        self.units = np.take_along_axis(units, self.focus, axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Compare with vectors that come in descending length."""
        if self.ids is None:
            self.start()
        vectors = fit(vectors, self.vectors.shape[1])
        at = 0
        while at < len(ids):
            end = at + int(np.searchsorted(-lengths[at:at + BUCKET_VECTORS], -BUCKET_SPREAD * lengths[at], side="right"))
            self.search_bucket(ids[at:end], vectors[at:end], lengths[at:end])
            at = end

    def search_bucket(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        reach = self.lengths * lengths[0] * (1 + SLACK)
        near = np.where(reach > 0, self.least / np.maximum(reach, 1e-300), -1)
        sharp = np.flatnonzero((self.least <= reach) & (near >= SHARP_COSINE))
        rows, at = self.by_coordinates(sharp, vectors, lengths, near) if len(sharp) else (sharp, sharp)
        hits = [(rows, at, np.einsum("ij,ij->i", self.vectors[rows], vectors[at]))]
        rest = np.flatnonzero((self.least <= reach) & (near < SHARP_COSINE))
        if len(rest):
            # Vectors shorter than all these queries ask for can't reach any of them.
            asked = np.min(np.where(self.lengths[rest] > 0, self.least[rest] / np.maximum(self.lengths[rest], 1e-300), -np.inf))
            long_enough = vectors[:int(np.searchsorted(-lengths * (1 + SLACK), -asked, side="right"))]
            products = self.vectors[rest] @ long_enough.T
            least = self.least[rest]
            if products.shape[1] > self.k:  # one more, as one may be the query's own
                least = np.maximum(least, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1])
            rows, at = np.nonzero(products >= least[:, None])
            hits.append((rest[rows], at, products[rows, at]))
        self.keep(*(np.concatenate(c) for c in zip(*hits)), ids)

    def by_coordinates(self, sharp: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector whose coordinates allow the cosine asked for."""
        units = np.ascontiguousarray((vectors / np.maximum(lengths, 1e-300)[:, None]).T)
        cosine = np.minimum(near[sharp], 1)
        allowed = np.ones((len(sharp), len(vectors)), bool)
        for i in range(self.focus.shape[1]):
            own = self.units[sharp, i]
            room = np.sqrt(np.maximum((1 - cosine ** 2) * (1 - own ** 2), 0)) + math.sqrt(SLACK)
            at = units[self.focus[sharp, i]]
            allowed &= (at >= (np.minimum(own * cosine, own) - room)[:, None]) & (at <= (np.maximum(own * cosine, own) + room)[:, None])
        rows, at = np.nonzero(allowed)
        return sharp[rows], at

    def keep(self, rows: np.ndarray, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored vectors into the k best of their queries; ties go to the smaller id."""
        new = (scores >= self.least[rows]) & (ids[at] != self.ids[rows])
        if not new.any():
            return
        row, score = np.concatenate([self.row, rows[new]]), np.concatenate([self.score, scores[new]])
        found = np.concatenate([self.found, ids[at][new]])
        order = np.lexsort((found, -score, row))
        row = row[order]
        counts = np.bincount(row, minlength=len(self.ids))
        starts = np.cumsum(counts) - counts
        best = np.arange(len(row)) - starts[row] < self.k
        self.row, self.score, self.found = row[best], score[order][best], found[order][best]
        full = counts >= self.k
        ends = np.cumsum(np.minimum(counts, self.k)) - 1
        self.least[full] = self.score[ends[full]]

    def results(self) -> pa.RecordBatch:
        queries = self.ids[self.row] if self.ids is not None else self.row
        return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(self.found, pa.int64()), pa.array(self.score, pa.float64())],
                                          ["query_id", "vec_id", "score"])


def fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors at another width: missing components count as 0, further ones meet only 0."""
    if vectors.shape[1] >= width:
        return vectors[:, :width]
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if len(set(sizes.tolist())) == 1:
        return values.reshape(len(sizes), -1)
    made = np.zeros((len(sizes), sizes.max()))
    made[np.arange(made.shape[1]) < sizes[:, None]] = values
    return made


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = None, None
        for batch in batches:
            parts, lengths, ids = (batch[c].to_numpy() for c in ("part", "length", "vec_id"))
            asks = np.isinf(lengths)
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(parts)]):
                if start == end:
                    continue
                if parts[start] != part:
                    if block:
                        yield block.results()
                    part, block = parts[start], Block(k)
                vectors = _matrix(batch["vector"].slice(start, end - start))
                if asks[start]:
                    block.add(ids[start:end], vectors)
                elif block.parts:
                    block.search(ids[start:end], vectors, lengths[start:end])
        if block:
            yield block.results()
    return run


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query the k vectors with the highest inner products: query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id.

    Both inputs have the columns vec_id (long) and vector (array of double); others are
    ignored. A vector isn't found by a query of its own id. Rows without an id, and vectors
    that are null or hold null or non-finite components, take no part. A shorter vector
    counts as ending in zeros. Products are exact if the components are whole numbers and
    squared lengths are below 2 ** 53. Repeated ids in the queries are one query each id.
    """
    columns = ["vec_id", F.col("vector").cast("array<double>").alias("vector")]
    usable = F.col("vec_id").isNotNull() & finite(F.col("vector"))
    asked = queries.where(usable).select(*columns).dropDuplicates(["vec_id"])
    # Of equal vectors only the k + 1 with the smallest ids can be among the k best of any query.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    held = vectors.where(usable).select(*columns).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    stripes = max(LEAST_STRIPES, math.ceil(vectors.count() / STRIPE_VECTORS))

    def dealt(df: DataFrame, length: Column, block: Column, stripe: Column) -> DataFrame:
        return df.select((block * stripes + stripe).alias("part"), length.alias("length"), "vec_id", "vector")

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    all_parts = dealt(asked.withColumn("stripe", every(stripes)), F.lit(float("inf")), own(blocks), F.col("stripe")).unionByName(
        dealt(held.withColumn("block", every(blocks)), length, F.col("block"), own(stripes)))
    found = (all_parts.repartition(blocks * stripes, "part").sortWithinPartitions("part", F.desc("length"))
             .mapInArrow(_search(k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
