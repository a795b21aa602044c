"""Hashed words of Arrow text columns, computed a block of bytes at a time.

Every function here runs inside a Spark task on one Arrow batch. Words are runs of
bytes outside a separator class, compared after lower-casing A-Z, and stand for
themselves as 64-bit hashes. Whole texts are read: a long text is cut into blocks at
separators, so working memory stays near ``BLOCK_BYTES`` times a small factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a single longer word makes its block longer.
BLOCK_BYTES = 1 << 17
#: Text bytes that callers take from an Arrow batch at once.
SLICE_BYTES = 8 << 20

#: Space and the control characters tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but digits and lower-case letters (upper case counts as lower).
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
_CASED_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(_U)
_BYTE_VALUES = _CASED_VALUES[_LOWER]


class Words(NamedTuple):
    """Words of several texts: hash, first byte and end byte of each; ``first[i]:first[i + 1]`` are text i's.

    ``prefixes`` holds, for each length asked for, the hashes of the words' first bytes.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits each depend on all input bits."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of about ``size`` text bytes, at least one row each."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(row, end - row)
        row = end


def _powers(n: int, base: int) -> np.ndarray:
    out = np.empty(n, _U)
    out[0] = 1
    out[1:] = _U(base)
    return np.multiply.accumulate(out, out=out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        _POWERS["up"] = _powers(n, _BASE)
        _POWERS["down"] = _powers(n, pow(_BASE, -1, 2**64))
    return _POWERS["up"], _POWERS["down"]


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITESPACE, prefixes: tuple[int, ...] = (), lower: bool = True
) -> Words:
    """All words of all texts, hashed after lower-casing A-Z, or as they are without ``lower``.

    ``prefixes`` lists prefix lengths in bytes; a shorter word is its own prefix.
    """
    values = _BYTE_VALUES if lower else _CASED_VALUES
    data, offsets = text_bytes(texts)
    hashes, starts, ends = [], [], []
    heads = [[np.zeros(0, _U)] for _ in prefixes]
    at, bounds = 0, np.unique(offsets)
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not separators[data[end]]:  # a word is never cut
            ahead = np.flatnonzero(separators[data[end : end + BLOCK_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(len(data), end + BLOCK_BYTES)
        block = data[at:end]
        inside = ~separators[block]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cut = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        opens[cut] = inside[cut]
        cut = cut[cut > 0] - 1
        closes[cut] = inside[cut]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, _U)
        np.cumsum(values[block] * up[: len(block)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        for length, out in zip(prefixes, heads):
            stop = np.minimum(s + length, e)
            out.append(mix((sums[stop] - sums[s]) * down[s] + _U(length)))
        starts.append(s + at)
        ends.append(e + at)
        at = end
    if not hashes:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U), empty, empty, np.zeros(len(offsets), np.int64), [h[0] for h in heads])
    start = np.concatenate(starts)
    return Words(
        np.concatenate(hashes),
        start,
        np.concatenate(ends),
        np.searchsorted(start, offsets),
        [np.concatenate(h) for h in heads],
    )


def hash_word(word: str) -> int:
    """The hash that ``split_words`` gives this word."""
    return int(split_words(pa.array([word]), np.zeros(256, bool)).hashes[0])


class HashIndex:
    """Positions of 64-bit hashes in a fixed list; most absent ones are told apart by one table read."""

    _BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.keys = np.asarray(hashes, _U)[self.order]
        self.seen = np.zeros(1 << self._BITS, bool)
        self.seen[self._slot(self.keys)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> _U(64 - self._BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the list, -1 where it is absent."""
        out = np.full(len(hashes), -1, np.int64)
        if len(self.keys):
            maybe = np.flatnonzero(self.seen[self._slot(hashes)])
            at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
            found = self.keys[at] == hashes[maybe]
            out[maybe[found]] = self.order[at[found]]
        return out
