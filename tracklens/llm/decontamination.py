"""Benchmark passages in documents, found in suffix arrays of the documents.

Each task turns a few MB of document text at a time into a suffix array over words: the
sorted list of the positions where a benchmark passage could start, compared by the words
that follow. Every window of every benchmark item is looked up in it by binary search,
which gives all its occurrences at once. The benchmark travels to the tasks in blocks of
bounded size, one pass per block, so it may be as large as it likes.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, map_texts
from tracklens.llm.tokens import PUNCTUATION, HashIndex, split_words
from tracklens.sources.tables import read_table

WINDOW = 10
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20
#: Document text whose suffixes are sorted at once.
SEARCHED_BYTES = 4 << 20


class Windows(NamedTuple):
    """The distinct windows of one benchmark block, as rows of word numbers from 1; 0 pads short ones."""

    words: HashIndex
    rows: np.ndarray
    lengths: np.ndarray
    #: ``items[owner[first[w]:first[w + 1]]]`` are the items that hold window w.
    first: np.ndarray
    owner: np.ndarray
    items: list[str]
    #: Hashes of the first words that windows start with, as many as the shortest has (two at most).
    heads: HashIndex
    head_length: int


def _pack(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _head_hashes(numbers: np.ndarray, following: np.ndarray) -> np.ndarray:
    return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (
        following.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    )


def benchmark_windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> Windows:
    """Cut items into windows of ``window`` words; a shorter item is one window, an empty one has none."""
    words = split_words(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    rows, lengths, owners = [], [], []
    for i in range(len(items)):
        own = numbers[words.first[i] : words.first[i + 1]] + 1
        if len(own) >= window:
            cut = np.lib.stride_tricks.sliding_window_view(own, window)
        elif len(own):
            cut = np.pad(own, (0, window - len(own)))[None]
        else:
            continue
        rows.append(cut)
        lengths.append(np.full(len(cut), min(window, len(own))))
        owners.append(np.full(len(cut), i))
    every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
    distinct, which = np.unique(every, axis=0, return_inverse=True)
    size = np.zeros(len(distinct), np.int64)
    size[which.ravel()] = np.concatenate(lengths) if rows else 0
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners) if rows else which.ravel()]), axis=1)
    head = int(min(2, size.min())) if len(size) else 2
    following = distinct[:, 1] if head == 2 else np.zeros(len(distinct), np.int64)
    return Windows(
        HashIndex(vocabulary),
        distinct,
        size,
        np.searchsorted(pairs[0], np.arange(len(distinct) + 1)),
        pairs[1],
        [str(item) for item, _ in items],
        HashIndex(np.unique(_head_hashes(distinct[:, 0], following))),
        head,
    )


def _suffix_array(numbers: np.ndarray, text_end: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that begin like some window: the words that follow each, and its position."""
    at = np.flatnonzero(numbers)
    if windows.head_length == 2:
        at = at[at + 1 < text_end[at]]
        at = at[numbers[at + 1] > 0]
        hashes = _head_hashes(numbers[at], numbers[at + 1])
    else:
        hashes = _head_hashes(numbers[at], np.zeros(len(at), np.int64))
    at = at[windows.heads.find(hashes) >= 0]
    steps = at[:, None] + np.arange(windows.rows.shape[1])
    inside = steps < text_end[at][:, None]
    suffixes = _pack(np.where(inside, numbers[np.minimum(steps, len(numbers) - 1)], 0))
    order = np.argsort(suffixes, kind="stable")
    return suffixes[order], at[order]


def find_windows(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its first word's number, whether each word is hit, and distinct (text, item) pairs."""
    words = split_words(texts, PUNCTUATION)
    numbers = windows.words.find(words.hashes) + 1
    counts = np.diff(words.first)
    suffixes, positions = _suffix_array(numbers, np.repeat(words.first[1:], counts), windows)
    past = windows.rows.copy()
    past[np.arange(past.shape[1]) >= windows.lengths[:, None]] = 0xFFFFFFFF  # after every continuation
    low = np.searchsorted(suffixes, _pack(windows.rows), "left")
    high = np.searchsorted(suffixes, _pack(past), "right")
    found = np.flatnonzero(high > low)
    times = (high - low)[found]
    which = np.repeat(found, times)
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    start = positions[low[which] + within]
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + windows.lengths[which], -1)
    text = np.searchsorted(words.first, start, "right") - 1
    seen = np.unique(np.stack([text, which]), axis=1) if len(which) else np.zeros((2, 0), np.int64)
    pairs = {
        (int(t), int(item)) for t, w in seen.T for item in windows.owner[windows.first[w] : windows.first[w + 1]]
    }
    return words.first, np.cumsum(edges[:-1]) > 0, np.array(sorted(pairs), np.int64).reshape(-1, 2)


def _longest_run(hit: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return int((edges[1::2] - edges[::2]).max()) if len(edges) else 0


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Words are runs of digits, letters and non-ASCII characters, compared in lower case.
    One row per document: ``doc_id, n_words, n_hit`` (words inside a matching window),
    ``n_items``, ``items_sha256`` (of the matching item ids), ``contaminated`` and
    ``longest_match``, the longest run of matching words. Null and empty texts have no
    words. Items without words match nothing, repeated item ids count once, and a null
    item id counts as empty. An empty benchmark leaves every document clean.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    state = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast("binary").alias("hit"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    schema = f"doc_id {kind}, text string, n_words bigint, hit binary, items array<string>"
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = benchmark_windows([(r.item_id, r.text) for r in own.collect()], window)
        search = _searcher(windows)
        if block < blocks - 1:
            state = map_texts(state, search, schema, SEARCHED_BYTES)

    def summary(batch: pa.RecordBatch) -> list:
        n_words = batch.column("n_words").to_pylist()
        n_hit, longest, n_items, digests = [], [], [], []
        for total, bits, ids in zip(n_words, batch.column("hit").to_pylist(), batch.column("items").to_pylist()):
            hit = np.unpackbits(np.frombuffer(bits or b"", np.uint8), count=total if bits else 0).astype(bool)
            ids = sorted(set(ids or ()))
            n_hit.append(int(hit.sum()))
            longest.append(_longest_run(hit))
            n_items.append(len(ids))
            digests.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
        return [
            batch.column("doc_id"),
            batch.column("n_words"),
            pa.array(n_hit, pa.int64()),
            pa.array(n_items, pa.int64()),
            pa.array(digests, pa.string()),
            pa.array([n > 0 for n in n_hit], pa.bool_()),
            pa.array(longest, pa.int64()),
        ]

    # The last search and the summary share a Python worker, and so its memory.
    return map_texts(
        state,
        lambda batch: summary(pa.RecordBatch.from_arrays(search(batch), batch.schema.names)),
        f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean, longest_match bigint",
        SEARCHED_BYTES,
    )


def _searcher(windows: Windows):
    def columns(batch: pa.RecordBatch) -> list:
        first, hit, pairs = find_windows(batch.column("text"), windows)
        bits, items = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
        for i in np.unique(pairs[:, 0]):
            own = np.packbits(hit[first[i] : first[i + 1]])
            bits[i] = (own | np.frombuffer(bits[i], np.uint8) if bits[i] else own).tobytes()
        for i, item in pairs:
            items[i] = (items[i] or []) + [windows.items[item]]
        return [
            batch.column("doc_id"),
            batch.column("text"),
            pa.array(np.diff(first), pa.int64()),
            pa.array(bits, pa.binary()),
            pa.array(items, pa.list_(pa.string())),
        ]

    return columns


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Matches of the whole ``benchmark`` table in the whole ``documents`` table."""
    return contamination(documents(spark, tables), read_table(spark, tables, "benchmark"))
