"""Remove passages of words that an earlier document, or an earlier place, already holds.

The repeats are the deep internal nodes of a suffix tree over all texts: a node whose path
is ``LENGTH`` words long starts at least two suffixes. Two steps keep the tree small enough
to build.

First, neighbouring windows of ``LENGTH`` words that share an anchor, the ``GRAM`` words in
them that hash lowest, form a block. Equal blocks are copies, so all but the earliest go at
once. Only blocks whose anchor also stands in a different block, as at the ends of a repeat,
can hold repeats that this misses.

Second, the suffixes that start in those blocks are sorted into a suffix tree. Ranges of
the sorted order, which are bounded by prefixes as long as it takes, give each task a few
subtrees of bounded size. Each task before that keeps the earliest of equal suffixes only, so
a passage that very many documents share is no large group anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, map_texts, stored
from tracklens.llm.tokens import Words, _power_tables, mix, split_words, text_bytes

LENGTH = 20
GRAM = 6
#: Words on one edge of the tree; an edge's label is their hash.
EDGE = 4
#: An anchor in more different blocks than this of one batch is dealt by block, not by anchor.
CROWDED = 8
#: Windows handled at once; a block that this cuts is compared suffix by suffix.
STEP = 1 << 19
#: Suffixes in the subtrees of one task.
SUBTREE = 1_000_000
_U = np.uint64


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


class _Rolling:
    """Hashes of any stretch of words, from prefix sums."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = _power_tables(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, _U)
        np.cumsum(words * self.up[: len(words)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def _ordered(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, Words]:
    """The batch's documents by id, repeated rows once, and their words."""
    batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"), ("doc_key", "ascending")]))
    key = batch.column("doc_key").to_numpy()
    batch = batch.filter(pa.array(np.append(True, key[1:] != key[:-1])))
    return batch, split_words(batch.column("text"), lower=False)


def _blocks(words: Words, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First word, number of windows, anchor hash and identity of each block."""
    gram = min(GRAM, length)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for begin in range(0, len(text) - length + 1, STEP):
        part = words.hashes[begin : begin + STEP + length - 1]
        own = text[begin : begin + STEP + length - 1]
        rolling = _Rolling(part)
        place = np.arange(len(part) - gram + 1)
        grams = rolling(place, gram)
        anchor = _lowest((grams >> _U(20) << _U(20)) | place.astype(_U), length - gram + 1) & _U((1 << 20) - 1)
        window = np.flatnonzero(own[: len(anchor)] == own[length - 1 :])  # windows inside one document
        if not len(window):
            continue
        anchor = anchor.astype(np.int64)[window]
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)))
        count = np.diff(np.append(first, len(window)))
        start, anchor = window[first], anchor[first]
        identity = mix(rolling(start, length + count - 1) + mix((count * 1009 + anchor - start).astype(_U)))
        yield start + begin, count, grams[anchor], identity


def _spans(batch: pa.RecordBatch, words: Words, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    """The documents of some blocks, with word positions counted from their own start."""
    text = np.searchsorted(words.first, start, "right") - 1
    return [batch.column("doc_id").take(pa.array(text)), batch.column("doc_key").take(pa.array(text)),
            pa.array(start - words.first[text]), pa.array(count)]


def _joined(start: np.ndarray, count: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows that follow one another in a document, from ascending starts."""
    if not len(start):
        return start, count
    opens = np.flatnonzero(np.append(True, (start[1:] != start[:-1] + count[:-1]) | np.isin(start[1:], first)))
    return start[opens], np.add.reduceat(count, opens)


def _find_blocks(length: int):
    def columns(batch: pa.RecordBatch) -> list:
        batch, words = _ordered(batch)
        found = list(_blocks(words, length)) or [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, _U),) * 2]
        start, count, anchor, identity = (np.concatenate(c) for c in zip(*found))
        _, earliest = np.unique(identity, return_index=True)
        copy = np.ones(len(start), bool)
        copy[earliest] = False
        gone, n_gone = _joined(start[copy], count[copy], words.first)
        keep = np.sort(earliest)
        start, count, anchor, identity = start[keep], count[keep], anchor[keep], identity[keep]
        _, own, kinds = np.unique(anchor, return_inverse=True, return_counts=True)
        crowded = kinds[own] > CROWDED
        # One block of a crowded anchor still goes to the anchor's own place, to show that others exist.
        marker = np.flatnonzero(crowded)[np.unique(own[crowded], return_index=True)[1]]
        at = np.concatenate([np.arange(len(start)), marker])
        deal = np.concatenate([np.where(crowded, identity, anchor), anchor[marker]])
        spans = [pa.concat_arrays(pair) for pair in zip(_spans(batch, words, start[at], count[at]), _spans(batch, words, gone, n_gone))]
        none = pa.nulls(len(gone), pa.int64())
        hashes = [pa.concat_arrays([pa.array(h.view(np.int64)), none]) for h in (deal, anchor[at], identity[at])]
        many = np.concatenate([crowded[at], np.zeros(len(gone), bool)])
        return [*spans, *hashes, pa.array(many)]

    return columns


def _paths(rolling: _Rolling, start: np.ndarray, length: int) -> np.ndarray:
    """The edges from the root to the node of ``length`` words, one row of labels for each suffix."""
    edge = min(EDGE, length)
    steps = [*range(0, length - edge, edge), length - edge]
    return np.stack([rolling(start + step, edge) for step in steps], axis=1)


def _suffixes(length: int):
    """Suffixes that start in the blocks ``wanted`` of each document; of equal ones the earliest, the others are repeats."""

    def columns(batch: pa.RecordBatch) -> list:
        batch, words = _ordered(batch)
        wanted = batch.column("wanted")
        text = pc.list_parent_indices(wanted).to_numpy()
        first, count = (pc.struct_field(wanted.flatten(), i).to_numpy() for i in (0, 1))
        start = np.repeat(first + words.first[text] - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.unique(start)
        paths = _paths(_Rolling(words.hashes), start, length)
        whole = paths[:, 0].copy()
        for label in paths.T[1:]:
            whole = mix(whole + label)
        _, earliest = np.unique(whole, return_index=True)
        repeated = np.ones(len(start), bool)
        repeated[earliest] = False
        labels = pa.py_buffer(paths.astype(">u8").tobytes())
        data = pa.Array.from_buffers(pa.binary(8 * paths.shape[1]), len(start), [None, labels]).cast(pa.binary())
        data = pc.if_else(pa.array(repeated), pa.scalar(None, pa.binary()), data)
        return [*_spans(batch, words, start, np.ones(len(start), np.int64))[:3], data]

    return columns


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk sorted subtrees: suffixes that share their whole path with an earlier one."""
    node, top = None, None
    for batch in batches:
        found = []
        places = zip(*(batch.column(c).to_pylist() for c in ("doc_key", "first")))
        for path, place in zip(batch.column("path").to_pylist(), places):
            if path != node:
                node, top = path, place
            elif place != top:
                found.append(place)
        keys, firsts = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(firsts, pa.int64())], ["doc_key", "first"])


def earlier_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_key, first, count``: windows of ``docs (doc_id, text, doc_key)`` that also start earlier."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {id_type}, doc_key bigint, first bigint"
    blocks = map_texts(docs, _find_blocks(length), f"{place}, count bigint, deal bigint, anchor bigint, block bigint, crowded boolean")
    order = [F.col("doc_id").asc_nulls_last(), "doc_key", "first"]
    same = Window.partitionBy("deal", "anchor", "block").orderBy(*order)
    anchor = Window.partitionBy("deal", "anchor")
    # Copies inside a batch have no block: they need no comparison, and are spread by their document.
    deal = F.coalesce("deal", "doc_key")
    ranked = (
        blocks.withColumn("deal", deal)
        .withColumn("copy", F.col("block").isNull() | (F.rank().over(same) > 1))
        .withColumn("mixed", F.max("crowded").over(anchor) | (F.min("block").over(anchor) < F.max("block").over(anchor)))
        .where("copy or mixed")
        .select("doc_id", "doc_key", "first", "count", "copy")
    )
    ranked = stored(ranked, "repeated_blocks")
    copies = ranked.where("copy").select("doc_key", "first", "count")
    wanted = ranked.where("not copy").groupBy("doc_key").agg(F.collect_list(F.struct("first", "count")).alias("wanted"))
    suffixes = stored(map_texts(docs.join(wanted, "doc_key"), _suffixes(length), f"{place}, path binary"), "suffixes")
    n_tasks = suffixes.count() // SUBTREE + 1
    subtrees = suffixes.where("path is not null").repartitionByRange(int(n_tasks), "path").sortWithinPartitions("path", *order)
    deep = subtrees.select("doc_key", "first", "path").mapInArrow(_deep_nodes, "doc_key bigint, first bigint")
    single = suffixes.where("path is null").select("doc_key", "first").unionByName(deep)
    return copies.unionByName(single.withColumn("count", F.lit(1).cast("long")))


def drop_earlier_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Delete every word that a passage of ``length`` words covers which already stands earlier.

    Words are separated by ASCII white space and compared as they are. Earlier means in a
    document with a smaller ``doc_id`` (null last), or before in the same one; passages never
    cross documents, and are judged on the texts as given. One row per input row:
    ``doc_id, n_words, n_removed, kept_text`` (the words that stay, joined by one space).
    Null, empty and short texts stay whole. Rows that repeat both id and text are one
    document; rows that share an id but not the text are ordered by a hash.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    found = earlier_passages(keyed, length).groupBy("doc_key").agg(F.collect_list(F.struct("first", "count")).alias("covered"))

    def columns(batch: pa.RecordBatch) -> list:
        words = split_words(batch.column("text"), lower=False)
        data, _ = text_bytes(batch.column("text"))
        covered = batch.column("covered")
        text = pc.list_parent_indices(covered).to_numpy()
        first, count = (pc.struct_field(covered.flatten(), i).to_numpy() for i in (0, 1))
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, first + words.first[text], 1)
        np.add.at(edges, first + words.first[text] + count + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        n_words = np.diff(words.first)
        n_gone = np.diff(np.append(0, np.cumsum(gone))[words.first])
        kept = []
        for a, b in zip(words.first[:-1], words.first[1:]):
            own = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(words.starts[own], words.ends[own])))
        return [batch.column("doc_id"), pa.array(n_words), pa.array(n_gone), pa.array(kept, pa.binary()).cast(pa.string())]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string"
    return map_texts(keyed.join(found, "doc_key", "left"), columns, schema)


def documents_without_earlier_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table, with a SHA-256 of each text that is left."""
    kept = drop_earlier_passages(documents(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
