"""Canonical Huffman codes of limited length over token ids, on numpy arrays."""

from __future__ import annotations

import numpy as np

LONGEST_CODE = 18     # bits; also the width of the decoding table's index
STRIDE = 128          # ids between two bit-offset checkpoints


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each symbol, at most `longest`, by merging packages.

    Each round pairs the cheapest items of the round before and adds the symbols again.
    Walking back from the last round tells how often every symbol was taken.
    """
    n = len(counts)
    if n == 1:
        return np.ones(1, np.uint8)
    order = np.argsort(counts, kind="stable")
    symbols = counts[order].astype(np.int64)
    items, rounds = np.empty(0, np.int64), []
    for _ in range(longest):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([symbols, pairs])
        at = np.argsort(merged, kind="stable")
        rounds.append(at < n)
        items = merged[at]
    sorted_lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for is_symbol in reversed(rounds):
        own = int(is_symbol[:taken].sum())
        sorted_lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.uint8)
    out[order] = sorted_lengths
    return out


class Code:
    """Codes in canonical order: by length, then id. `ids` ascend; `lengths` go with them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        sizes = lengths[order].astype(np.int64)
        # As numbers of LONGEST_CODE bits, canonical codes tile the range without a gap.
        spans = np.int64(1) << (LONGEST_CODE - sizes)
        starts = np.cumsum(spans) - spans
        self.symbol = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.size = np.ones(1 << LONGEST_CODE, np.uint8)
        filled = int(spans.sum())
        self.symbol[:filled] = np.repeat(ids[order], spans)
        self.size[:filled] = np.repeat(sizes, spans)
        top = int(ids.max()) + 1 if len(ids) else 1
        self.code, self.bits = np.zeros(top, np.uint64), np.zeros(top, np.uint8)
        self.code[ids[order]] = starts >> (LONGEST_CODE - sizes)
        self.bits[ids[order]] = sizes

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of a block and the bit offset of every STRIDE-th id."""
        sizes = self.bits[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word = starts >> 5
        placed = self.code[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))  # a code starts in every word, as codes are shorter than words
        out = np.zeros(len(first) + 1, np.uint32)
        out[:-1] = np.add.reduceat(placed >> np.uint64(32), first)
        out[1:] |= np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first).astype(np.uint32)
        return out.astype(">u4").tobytes(), starts[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a block. All runs between checkpoints advance together, one table
        lookup an id."""
        words = np.concatenate([np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(STRIDE, np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.uint64)
        out = np.empty((len(at), STRIDE), np.uint32)
        mask, shift = np.uint64((1 << LONGEST_CODE) - 1), np.uint64(64 - LONGEST_CODE)
        for i in range(STRIDE):
            window = (pairs[at >> np.uint64(5)] >> (shift - (at & np.uint64(31)))) & mask
            out[:, i] = self.symbol[window]
            at += self.size[window]
        return out.reshape(-1)[:n]
