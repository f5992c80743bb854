"""Language identification by compression.

Text compresses best with a dictionary of its own language. For each language, some
training documents form a raw-content zstandard dictionary; a document gets the language
whose dictionary makes it smallest. Only letters and word gaps are compressed, in lower
case; between languages that tie, the one with more training documents wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAINING_DOCUMENTS = 400      # different texts per language, the bounded sample that the dictionaries are made from
HASHES = 1 << 30              # places that the texts of a language are sampled from
DICTIONARY_BYTES = 1 << 17
LEVEL = 9
BYTES_PER_NAT = 4.0           # margin in compressed bytes that makes a language e times as likely
OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The words of a text in lower case, a space around each."""
    return f" {OTHER.sub(' ', text.lower()).strip()} "


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language, the most frequent first, from text and lang of training
    rows; rows without either are left out.

    The sample is taken by a hash of the text, so it doesn't depend on how the table is
    stored, and copies of a text count once. Each text adds one part of it at most, from a
    place that another hash picks. Only the sampled parts leave the tasks that read them.
    """
    part = DICTIONARY_BYTES // 64
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - part, F.lit(0)) + 1) + 1
    hashed = (labelled.where("lang is not null and length(text) > 0")
              .select("lang", F.xxhash64("text").alias("hash"), F.substr("text", start.cast("int"), F.lit(part)).alias("text")))
    known = hashed.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("hash").alias("texts")).collect()
    frequent = {r.lang: -r.n for r in known}
    if not known:
        return {}
    # Twice as many as needed, so that the estimate of a language's texts may be off.
    places = F.create_map(*[F.lit(v) for r in known for v in (r.lang, min(HASHES, 2 * TRAINING_DOCUMENTS * HASHES // max(r.texts, 1) + 1))])
    order = Window.partitionBy("lang").orderBy("hash")
    rows = (hashed.where(F.pmod("hash", F.lit(HASHES)) < places[F.col("lang")]).dropDuplicates(["lang", "hash"])
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_DOCUMENTS).select("lang", "n", "text").collect())
    out: dict[str, bytes] = {}
    for r in sorted(rows, key=lambda r: (frequent[r.lang], r.lang, r.n)):
        out[r.lang] = (out.get(r.lang, b"") + letters(r.text).encode())[:DICTIONARY_BYTES]
    return out


class Languages:
    """Compressors of all languages, for one worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zstd
        self.names = list(dictionaries)
        made = [zstd.ZstdCompressionDict(dictionaries[n], dict_type=zstd.DICT_TYPE_RAWCONTENT) for n in self.names]
        for d in made:
            d.precompute_compress(level=LEVEL)
        self.compress = [zstd.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False).compress for d in made]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, its score, whether the margin is narrow)."""
        if not self.names or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, True
        data = letters(text).encode()
        sizes = np.array([len(c(data)) for c in self.compress])
        best = int(sizes.argmin())
        score = float(1 / np.exp((sizes[best] - sizes) / BYTES_PER_NAT).sum())
        return self.names[best], score, score < 0.5


def predict_languages(docs: DataFrame, known: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document.

    lang_pred is the best language even where `rejected` says that another came too close
    to tell; it is "und" with score 0 for null texts and texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages(shared.value)
        for batch in batches:
            found = [languages.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                names=["doc_id", "lang_pred", "score", "rejected"])
    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from dictionaries of the documents that
    aren't held out: doc_id, held_out, lang_pred, score, rejected."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return (predict_languages(docs, dictionaries(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
