"""Token counts by a two-tier lookup on the map side.

The most frequent pieces of the corpus and their token counts are broadcast as one small
table. Other pieces are encoded once by the worker that meets them and kept in its cache.
No piece of a document is ever shuffled: what the tasks exchange to find the frequent
pieces is a summary of fixed size each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.pieces import cut

FREQUENT_PIECES = 1 << 15     # rows of the broadcast table
SUMMARY_PIECES = 1 << 13      # rows that a task adds to the corpus summary
CACHED_PIECES = 400_000       # a worker's cache starts anew beyond this


def frequent_pieces(docs: DataFrame) -> list[str]:
    """The most frequent pieces over all documents. A task that meets very many different
    pieces forgets the rarest ones as it goes, which can cost speed but never a count."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(cut(text) or ())
                if len(seen) > CACHED_PIECES:
                    seen = Counter(dict(seen.most_common(CACHED_PIECES // 4)))
        top = seen.most_common(SUMMARY_PIECES)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         names=["piece", "n"])
    found = docs.select("text").mapInArrow(summarize, "piece string, n long")
    top = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)
    return [r.piece for r in top.collect()]


class PieceCounts(dict):
    """Token counts of pieces, filled on demand by a sentencepiece model."""

    def __init__(self, model: bytes, known: dict[str, int]):
        import sentencepiece
        super().__init__(known)
        self.known = known
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHED_PIECES:
            self.clear()
            self.update(self.known)
        # The model puts a space mark before every input; before a line feed it isn't in the text.
        n = self[piece] = len(self.encode(piece)) - (piece[0] == "\n")
        return n

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        pieces = cut(text)
        return len(self.encode(text)) if pieces is None else sum(map(self.__getitem__, pieces))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for every document.

    model_path names a sentencepiece model with byte fallback, read on the Spark driver.
    Counts are those of encoding the whole text, without begin and end marks. Null and
    empty texts have no bytes and no tokens.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    counts = PieceCounts(model, {})
    shared = spark.sparkContext.broadcast((model, {p: counts[p] for p in frequent_pieces(docs)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceCounts(*shared.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(known.of_text, texts), pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    out = docs.select("doc_id", size, "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
