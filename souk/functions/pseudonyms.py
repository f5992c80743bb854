"""Keyed hashing of identifiers, as Spark expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 64  # of SHA-256


def secret_pads(spark: SparkSession, secret: str) -> DataFrame:
    """One row with the two keys that HMAC derives from a secret.

    They come as data and not as literals, so that no query plan or log shows them.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    return spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")


def pseudonym(value: Column, pads: DataFrame) -> Column:
    """HMAC-SHA-256 of a text in lower-case hex; null for null and for the empty text."""
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()
    hashed = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value != "", F.sha2(F.concat(outer, hashed), 256))
