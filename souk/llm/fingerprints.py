"""Merkle fingerprints of texts.

A text is cut into paragraphs (lines; long ones into runs of a few words), paragraphs
into sections, and every node hashes the nodes below it. Equal roots mean equal texts.
Below different roots, equal sections and paragraphs are common text and the rest is
where the texts were edited. Inside a line, a paragraph ends where a hash of the last few
characters says so, and section ends depend on the paragraphs' own hashes. So an insertion
moves only the paragraphs and sections around it, also in a long line.

Written out, a fingerprint is the root, a colon, and the sections divided by commas, a
section being the first six hex digits of each of its paragraphs' hashes.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

DIGITS = 6
SECTION = 16   # paragraphs of a section on average
LONGEST = 256  # bytes of a paragraph
WORD_ENDS, INSIDE = 48, 2   # of 256 places after a word, or inside one, so many end a paragraph
MIX = np.uint64(0x9E3779B97F4A7C15)


def paragraphs(text: str) -> list[bytes]:
    """The paragraphs of a text in UTF-8; joined, they are the text."""
    data = text.encode()
    if not data:
        return []
    here = np.frombuffer(data, "u1")[:-1]
    after = np.frombuffer(data, "u1")[1:]
    last = np.ndarray(len(here), "<u8", bytes(7) + data, strides=(1,))  # the eight bytes up to each place
    mixed = last * MIX
    chance = mixed >> np.uint64(56)
    blank, starts = here <= 32, after > 32
    inside = ~blank & starts & (after & 0xC0 != 0x80) & (here != after)
    ends = (blank & starts & (chance < WORD_ENDS)) | (inside & (chance < INSIDE)) | ((here == 10) & (after != 10))
    out, start = [], 0
    for end in [*(np.flatnonzero(ends) + 1).tolist(), len(data)]:
        while end - start > LONGEST:  # at the smallest hash, so that repeated words are cut alike too
            least = start + LONGEST // 2
            stop = least + int(mixed[least - 1:start + LONGEST - 1].argmin())
            out.append(data[start:stop])
            start = stop
        out.append(data[start:end])
        start = end
    return out


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty, and an empty text has only a root."""
    sections: list[str] = []
    root, section, shown = blake2b(digest_size=16), blake2b(digest_size=16), []
    for paragraph in paragraphs(text or ""):
        node = xxhash.xxh3_128_digest(paragraph)
        section.update(node)
        shown.append(node[:DIGITS // 2])
        if node[-1] < 256 // SECTION:
            root.update(section.digest())
            sections.append(b"".join(shown).hex())
            section, shown = blake2b(digest_size=16), []
    if shown:
        root.update(section.digest())
        sections.append(b"".join(shown).hex())
    return f"{root.hexdigest()}:{','.join(sections)}"


def _paragraphs(sections: Counter[str]) -> Counter[str]:
    return Counter(s[i:i + DIGITS] for s, n in sections.items() for _ in range(n) for i in range(0, len(s), DIGITS))


def likeness(a: str, b: str) -> float:
    """Share of paragraphs in common, 0 to 1: equal branches count whole, and only
    differing sections are opened."""
    (root_a, tree_a), (root_b, tree_b) = a.split(":"), b.split(":")
    if root_a == root_b:
        return 1.0
    own, other = Counter(tree_a.split(",")), Counter(tree_b.split(","))
    same = own & other
    size = len(tree_a.replace(",", "")) + len(tree_b.replace(",", ""))
    common = sum(len(s) * n for s, n in same.items()) // DIGITS
    common += (_paragraphs(own - same) & _paragraphs(other - same)).total()
    return 2 * common * DIGITS / size


def edited_range(a: str, b: str) -> tuple[int, int, int]:
    """Where two texts differ: (first differing paragraph, paragraphs from there in a, in b)."""
    first, second = ([t[i:i + DIGITS] for i in range(0, len(t), DIGITS)] for t in (x.split(":")[1].replace(",", "") for x in (a, b)))
    start = next((i for i, (p, q) in enumerate(zip(first, second)) if p != q), min(len(first), len(second)))
    end = next((i for i, (p, q) in enumerate(zip(first[start:][::-1], second[start:][::-1])) if p != q),
               min(len(first), len(second)) - start)
    return start, len(first) - start - end, len(second) - start - end


@pandas_udf(StringType())
def merkle_fingerprint(text: pd.Series) -> pd.Series:
    return text.map(fingerprint)


@pandas_udf(DoubleType())
def merkle_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(map(likeness, a, b), dtype="float64")
