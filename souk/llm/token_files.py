"""Token-id files: Huffman-coded blocks in document order.

A file set is a folder with two Parquet tables. `codes` has the code length of every id
that occurs, from its count over the whole corpus; canonical codes follow from that.
`blocks` has runs of whole documents: part and start (the block's place in the global
order: a range of documents, and the ids of that range before it), the documents' ids and token counts, the coded bits, and the bit offset of every
128th id, so a reader can start anywhere. Blocks are decoded independently. Parquet
carries them, so Spark's committers keep out half-written files of lost executors.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.huffman import Code, code_lengths
from souk.llm.pieces import cut
from souk.llm.staging import staged
from souk.operators.joins import broadcast_bounded

BLOCK_IDS = 1 << 19
CACHED_PIECES = 1_000_000


class PieceIds(dict):
    """Ids of pieces as little-endian bytes, filled by a byte-level BPE of the tokenizers library.

    A Latin word and the ASCII marks after it are always cut apart and then encoded each on
    its own. For these the library's model is called directly, which saves most of the time.
    """

    WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
    PROBE = ["Word", "été,", "\nŁódź", "don't", "\nno.)", "x"]

    def __init__(self, model: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str  # how the model spells a text's bytes
        self.spelling = {c: spell(chr(c))[0][0] for c in (*range(0x21, 0x7F), *range(0xC0, 0x250))}
        self.space, self.feed = spell(" ")[0][0], self.whole(["\n"])[0]
        self.direct = True
        self.direct = [self.encode(p) for p in self.PROBE] == self.whole([p if p[0] == "\n" else " " + p for p in self.PROBE])

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def encode(self, piece: str) -> bytes:
        word = self.direct and self.WORD.fullmatch(piece)
        if not word:
            return self.whole([piece if piece[0] == "\n" else " " + piece])[0]
        feed, letters, marks = word.groups()
        tokens = self.model.tokenize(("" if feed else self.space) + letters.translate(self.spelling))
        if marks:
            tokens += self.model.tokenize(marks.translate(self.spelling))
        ids = array("H" if self.kind == "<u2" else "I", [t.id for t in tokens]).tobytes()
        return self.feed + ids if feed else ids

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < CACHED_PIECES:  # what came first is frequent and stays
            self[piece] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """A first piece is looked up as the start of a line, and the line feed's id is dropped."""
        pieces = None if not text or any(m in text for m in self.marks) else cut(text)
        if pieces is None:
            return self.whole([text or ""])[0]
        pieces[0] = "\n" + pieces[0]
        return b"".join(map(self.__getitem__, pieces))[len(self.feed):]


@cache
def piece_ids(model: str) -> PieceIds:
    """One cache for each worker process, which keeps it from task to task."""
    return PieceIds(model)


def _tokenized(docs: DataFrame, model: str, end_id: int) -> tuple[DataFrame, str]:
    """Documents in ascending doc_id order with their ids, the end id included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = PieceIds(model).kind
    end = np.array([end_id], kind).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task has one range of documents in order, so it can count the ids before each."""
        known, start = piece_ids(shared.value), 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                ids = [known.of_text(t) + end for t in some.column(2).to_pylist()]
                ends = start + np.cumsum([len(i) // len(end) for i in ids])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([start, *ends[:-1]], pa.int64()), some.column(1),
                                                  pa.array(ids, pa.binary())], names=["part", "start", "doc_id", "ids"])
                start = int(ends[-1])
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return staged(ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
                  .mapInArrow(tokenize, "part int, start long, doc_id long, ids binary"), "tokens"), kind


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append end_id, and write the file set to the new folder `path`.

    Documents go in ascending doc_id order, null ids first, repeated ids by a hash of the
    text. Null and empty texts hold only the end id; an empty table gives an empty file set.
    Special strings in a text are treated as the tokenizer does by default.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokens, kind = _tokenized(docs, f.read(), end_id)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            some = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(seen))
            some[: len(seen)] += seen
            seen = some
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seen[ids], pa.int64())], names=["id", "n"])
    counted = (tokens.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
               .orderBy("id").collect())  # at most the vocabulary
    ids, counts = np.array([r.id for r in counted], np.int64), np.array([r.n for r in counted], np.int64)
    lengths = code_lengths(counts) if len(ids) else np.zeros(0, np.uint8)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((ids, lengths))
    schema = "part int, start long, doc_ids array<long>, doc_tokens array<int>, n_ids long, checkpoints array<long>, bits binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)

        def block(rows: list[tuple]) -> pa.RecordBatch:
            held = np.frombuffer(b"".join(r[3] for r in rows), kind)
            bits, checkpoints = code.encode(held)
            width = np.dtype(kind).itemsize
            columns = [rows[0][0]], [rows[0][1]], [[r[2] for r in rows]], [[len(r[3]) // width for r in rows]], [len(held)], [checkpoints], [bits]
            types = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["part", "start", "doc_ids", "doc_tokens", "n_ids", "checkpoints", "bits"])
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (size >= BLOCK_IDS or row[:2] != (rows[0][0], rows[0][1] + size)):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) // np.dtype(kind).itemsize
        if rows:
            yield block(rows)
    tokens.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian
    unsigned 32-bit) of every document in a file set."""
    codes = spark.read.schema("id int, bits int").parquet(f"{path}/codes").collect()
    shared = spark.sparkContext.broadcast((np.array([r.id for r in codes], np.int64), np.array([r.bits for r in codes], np.uint8)))
    blocks = spark.read.schema("part int, start long, doc_ids array<long>, doc_tokens array<int>, n_ids long, "
                               "checkpoints array<long>, bits binary").parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()  # one row per range of documents
    before = accumulate((r.n for r in sorted(sizes)), initial=0)
    offsets = broadcast_bounded(spark.createDataFrame([(r.part, n) for r, n in zip(sorted(sizes), before)], "part int, offset long"), len(sizes))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for start, doc_ids, sizes, n, checkpoints, bits in zip(*(c.to_pylist() for c in batch.columns)):
                ids = code.decode(bits, np.array(checkpoints), n).astype("<u4")
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 1024):
                    cuts = [(int(e - s), int(e)) for s, e in zip(sizes[at:at + 1024], ends[at:at + 1024])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[at:at + 1024], pa.int64()), pa.array([start + a for a, _ in cuts], pa.int64()),
                         pa.array(sizes[at:at + 1024], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in cuts], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
    return (blocks.join(offsets, "part").select((F.col("offset") + F.col("start")).alias("start"), "doc_ids", "doc_tokens", "n_ids", "checkpoints", "bits")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
