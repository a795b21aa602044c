"""Remove long passages that occur more than once anywhere in the documents.

A passage of ``LENGTH`` bytes belongs to the anchor it contains: the position whose next
``ANCHOR_BYTES`` bytes hash lowest. Equal passages have equal anchors, so only text around
equal anchors needs comparing. Passages that follow one another and share an anchor are one
block, and blocks that occur twice are repeats as a whole.

What is left are different blocks around one anchor, as at the ends of a repeat. One copy of
each goes, with its text, to the index of its anchor: a run-compressed Burrows-Wheeler
transform. Such text is repetitive, so its transform has few runs. The longest match of any
position with other text ends where that of the nearest run end before it does, so the
matches at the run ends give all matching statistics. An anchor in very many different
blocks, such as a common line, would make its index large; there single passages are counted.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, map_texts, stored
from tracklens.llm.tokens import _power_tables, mix, text_bytes

LENGTH = 200
ANCHOR_BYTES = 64
#: Passage starts handled at once; a block that this cuts is compared like one at the end of a repeat.
STEP = 1 << 17
#: An anchor in more different blocks of one batch, or in more blocks of all batches, is not indexed.
CROWDED_BATCH, CROWDED = 32, 1000
#: Text in one index, on average.
INDEX_BYTES = 1 << 20
#: Ends each stretch of indexed text; no UTF-8 text holds this byte.
END = 0xFF
_U = np.uint64
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256).astype(_U)


class _Rolling:
    """Hashes of any stretch of bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _blocks(data: np.ndarray, length: int):
    """For one text: each block's first passage, number of passages, anchor hash and identity."""
    gram = min(ANCHOR_BYTES, length)
    for begin in range(0, len(data) - length + 1, STEP):
        part = data[begin : begin + STEP + length - 1]
        rolling = _Rolling(part)
        place = np.arange(len(part) - gram + 1)
        grams = rolling(place, gram)
        anchor = _lowest((grams >> _U(18) << _U(18)) | place.astype(_U), length - gram + 1) & _U((1 << 18) - 1)
        anchor = anchor.astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(first, len(anchor)))
        own = anchor[first]
        identity = mix(rolling(first, length + count - 1) + mix((count * 1009 + own - first).astype(_U)))
        yield first + begin, count, grams[own].view(np.int64), identity.view(np.int64)


def _joined(key: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages, with those that follow one another in a document made one."""
    if not len(key):
        return key, first, count
    opens = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (first[1:] != (first + count)[:-1])))
    return key[opens], first[opens], np.add.reduceat(count, opens)


def _find_blocks(length: int):
    """The different blocks of a batch with their number ``n``, and the places of further copies (without a block)."""

    def columns(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column("text"))
        found = [(np.zeros(0, np.int64),) * 5]
        for key, a, b in zip(batch.column("doc_key").to_pylist(), offsets[:-1], offsets[1:]):
            found += [(np.full(len(part[0]), key), *part) for part in _blocks(data[a:b], length)]
        key, first, count, anchor, block = (np.concatenate(c) for c in zip(*found))
        _, one, own, n = np.unique(block, return_index=True, return_inverse=True, return_counts=True)
        copy = np.flatnonzero(one[own] != np.arange(len(block)))
        key_2, first_2, count_2 = _joined(key[copy], first[copy], count[copy])
        _, kind, kinds = np.unique(anchor[one], return_inverse=True, return_counts=True)
        crowded = kinds[kind] > CROWDED_BATCH
        # One block of a crowded anchor also goes to the anchor's own place, to show that there are others.
        marker = np.flatnonzero(crowded)[np.unique(kind[crowded], return_index=True)[1]]
        at = one[np.append(np.arange(len(one)), marker)]
        deal = np.append(np.where(crowded, block[one], anchor[one]), anchor[one][marker])
        none = pa.nulls(len(key_2), pa.int64())
        return [
            np.append(key[at], key_2),
            np.append(first[at], first_2),
            np.append(count[at], count_2),
            np.append(deal, key_2 + first_2),
            pa.concat_arrays([pa.array(anchor[at]), none]),
            pa.concat_arrays([pa.array(block[at]), none]),
            np.append(np.append(n, n[marker]), np.full(len(key_2), 2)),
            np.concatenate([crowded, crowded[marker], np.zeros(len(key_2), bool)]),
        ]

    return columns


def _contexts(length: int):
    """The text of each wanted block, dealt by its anchor.

    Blocks with a crowded anchor give their different passages instead, dealt by hash, and
    those that occur twice in the batch also as runs that need no more comparing (not dealt).
    """

    def columns(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column("text"))
        wanted = batch.column("wanted")
        text = pc.list_parent_indices(wanted).to_numpy()
        first, count, anchor, crowded = (f.to_numpy(zero_copy_only=False) for f in wanted.flatten().flatten())
        key = batch.column("doc_key").to_numpy()[text]
        start = first + offsets[text]
        whole = np.flatnonzero(~crowded)
        contexts = [data[a:b].tobytes() for a, b in zip(start[whole], (start + count + length - 1)[whole])]
        singles = [(np.zeros(0, np.int64),) * 3]
        for i in np.flatnonzero(crowded):
            at = np.arange(count[i])
            hashes = _Rolling(data[start[i] : start[i] + count[i] + length - 1])(at, length)
            singles.append((np.full(count[i], key[i]), first[i] + at, hashes.view(np.int64)))
        key_1, first_1, passage = (np.concatenate(c) for c in zip(*singles))
        _, one, own, n = np.unique(passage, return_index=True, return_inverse=True, return_counts=True)
        again = n[own] > 1
        key_2, first_2, count_2 = _joined(key_1[again], first_1[again], np.ones(again.sum(), np.int64))
        deal = np.append(anchor[whole], passage[one])
        return [
            np.concatenate([key[whole], key_1[one], key_2]),
            np.concatenate([first[whole], first_1[one], first_2]),
            np.concatenate([count[whole], np.ones(len(one), np.int64), count_2]),
            pa.concat_arrays([pa.array(deal), pa.nulls(len(key_2), pa.int64())]),
            pa.concat_arrays([pa.array(contexts, pa.binary()), pa.nulls(len(one) + len(key_2), pa.binary())]),
        ]

    return columns


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in byte order; each round doubles the bytes compared where there are ties."""
    n, depth = len(text), 8
    padded = np.append(text, np.zeros(depth, np.uint8)).astype(_U)
    key = np.zeros(n, _U)
    for i in range(depth):
        key = key << _U(8) | padded[i : i + n]
    order = np.argsort(key)
    tied = np.arange(n)  # places in the order that are not settled yet
    rank = np.zeros(n + 1, np.int64)  # 0 is the end of the text
    key = key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + 1
        open_ = ~(new & np.append(new[1:], True))
        tied = tied[open_]
        if not len(tied):
            return order
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + depth, n)]
        by_key = np.argsort(key)
        order[tied], key = at[by_key], key[by_key]
        depth *= 2


class RunIndex(NamedTuple):
    """A Burrows-Wheeler transform in runs: each run's byte and length, and the text positions of
    the suffixes at its first and last place."""

    byte: np.ndarray
    length: np.ndarray
    head: np.ndarray
    tail: np.ndarray


def run_index(text: np.ndarray) -> RunIndex:
    """The index of stretches of text that each end with ``END``; starts of stretches are runs of their own."""
    order = suffix_order(text)
    byte = text[order - 1]
    opens = np.flatnonzero(np.append(True, (byte[1:] != byte[:-1]) | (byte[1:] == END)))
    closes = np.append(opens[1:], len(order)) - 1
    return RunIndex(byte[opens], closes - opens + 1, order[opens], order[closes])


def long_matches(text: np.ndarray, index: RunIndex, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the matches of at least ``length`` bytes at the run ends.

    Neighbours inside a run are preceded by the same byte, so their match only continues one
    that starts further left. The matches at run ends therefore cover all others.
    """
    rolling = _Rolling(text)
    ends = np.flatnonzero(text == END)
    one, other = index.tail[:-1], index.head[1:]
    room = np.minimum(ends[np.searchsorted(ends, one)] - one, ends[np.searchsorted(ends, other)] - other)
    fits = np.flatnonzero(room >= length)
    fits = fits[rolling(one[fits], length) == rolling(other[fits], length)]
    one, other, high = one[fits], other[fits], room[fits]
    low = np.full(len(fits), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = rolling(one, middle) == rolling(other, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return np.append(one, other), np.append(low, low)


def _indexed_repeats(length: int):
    """Passages of one index that occur twice in it, as runs of passage starts."""

    def repeats(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_key", "ascending"), ("first", "ascending")])
        parts, starts, keys, firsts = [], [], [], []
        size = end = 0
        for key, first, context in zip(*(table.column(c).to_pylist() for c in ("doc_key", "first", "context"))):
            if not keys or key != keys[-1] or first > end:
                parts.append(bytes([END]))
                size, end = size + 1, first
                starts.append(size)
                keys.append(key)
                firsts.append(first)
            parts.append(context[end - first :])  # blocks of one document overlap; each byte is indexed once
            size, end = size + len(parts[-1]), end + len(parts[-1])
        text = np.frombuffer(b"".join([*parts, bytes([END])]), np.uint8)
        start, matched = long_matches(text, run_index(text), length)
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + matched - length + 1, -1)
        marks = np.diff(np.cumsum(edges) > 0, prepend=False, append=False).nonzero()[0]
        opens, closes = marks[::2], marks[1::2]
        stretch = np.searchsorted(starts, opens, "right") - 1
        first = np.array(firsts, np.int64)[stretch] + opens - np.array(starts, np.int64)[stretch]
        return pa.table({"doc_key": np.array(keys, np.int64)[stretch], "first": first, "count": closes - opens})

    return repeats


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_key, first, count``: runs of passages of ``docs (text, doc_key)`` that also start elsewhere."""
    place = "doc_key bigint, first bigint"
    schema = f"{place}, count bigint, deal bigint, anchor bigint, block bigint, n bigint, crowded boolean"
    anchor = Window.partitionBy("deal", "anchor")
    same = Window.partitionBy("deal", "anchor", "block")
    blocks = (
        map_texts(docs, _find_blocks(length), schema)
        .withColumn("mixed", F.max("crowded").over(anchor) | (F.min("block").over(anchor) < F.max("block").over(anchor)))
        .withColumn("crowded", F.max("crowded").over(anchor) | (F.count("*").over(anchor) > CROWDED))
        .withColumn("repeated", F.sum("n").over(same) > 1)
        .withColumn("wanted", F.col("mixed") & F.col("block").isNotNull() & (F.row_number().over(same.orderBy("doc_key", "first")) == 1))
        .where("repeated or wanted")
        .select("doc_key", "first", "count", "anchor", "crowded", "repeated", "wanted")
    )
    blocks = stored(blocks, "blocks")
    wanted = blocks.where("wanted")
    size = wanted.agg(F.sum(F.col("count") + length)).first()[0] or 0
    wanted = wanted.groupBy("doc_key").agg(F.collect_set(F.struct("first", "count", "anchor", "crowded")).alias("wanted"))
    compared = map_texts(docs.join(wanted, "doc_key"), _contexts(length), f"{place}, count bigint, deal bigint, context binary")
    compared = stored(compared, "block_texts")

    indexes = compared.where("context is not null").withColumn("index", F.pmod("deal", F.lit(size // INDEX_BYTES + 1)))
    spans = indexes.select("index", "doc_key", "first", "context").groupBy("index")
    spans = spans.applyInArrow(_indexed_repeats(length), f"{place}, count bigint")
    # Rows that repeat id and text share their places, so rows are counted here, not places.
    passages = compared.where("context is null and deal is not null")
    twice = passages.groupBy("deal").agg(F.count("*").alias("n")).where("n > 1")
    single = passages.join(twice, "deal", "left_semi").unionByName(compared.where("deal is null"))
    return blocks.where("repeated").select("doc_key", "first", "count").unionByName(spans).unionByName(single.select("doc_key", "first", "count"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Delete every byte that a repeated passage of ``length`` bytes covers.

    Texts are UTF-8 bytes, null counts as empty, and passages never cross documents. All
    occurrences go, in the same document or others, and overlapping ones count. One row per
    document: ``doc_id, n_bytes, n_removed, n_spans`` (runs of deleted bytes) and
    ``kept_sha256`` of the bytes that stay. Repeated rows are copies of one another, so
    their long passages go. Texts shorter than ``length`` stay whole.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    found = repeated_passages(keyed.select("text", "doc_key"), length)
    covered = found.groupBy("doc_key").agg(F.collect_list(F.struct("first", "count")).alias("covered"))

    def summary(batch: pa.RecordBatch) -> list:
        out = []
        data, offsets = text_bytes(batch.column("text"))
        covered = batch.column("covered")
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            edges = np.zeros(b - a + 1, np.int64)
            if covered[i].is_valid:
                first, count = (f.to_numpy() for f in covered[i].values.flatten())
                np.add.at(edges, first, 1)
                np.add.at(edges, first + count + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
            out.append((int(b - a), int(gone.sum()), runs, hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest()))
        return [batch.column("doc_id"), *(pa.array(c) for c in zip(*out))]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return map_texts(keyed.join(covered, "doc_key", "left"), summary, schema)


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return remove_repeats(documents(spark, tables))
