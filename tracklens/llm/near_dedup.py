"""Near duplicates: circulant MinHash signatures, banding and exact Jaccard verification.

Two permutations make every signature coordinate: the first scatters a document's
shingles, the second is shifted by one more place for each coordinate, and the
coordinate is the smallest value it gives. Documents that agree in a whole band of
coordinates share a bucket. Links are sought in two passes, so that a large group of
copies never becomes all its pairs. First every member of a bucket is compared with a
few representatives of it. Then only buckets whose members are still in different components
are compared in full, in blocks of bounded size, and each block returns no more links
than connect its members. Every link is confirmed on the complete shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.components import connected_components
from tracklens.llm.frames import documents, filter_bit, key_filter, map_texts, passes, stored
from tracklens.llm.tokens import mix, split_words

SHINGLE_WORDS = 5
#: Least share of common shingles, in hundredths.
SIMILARITY = 80
BANDS = 28
BAND_ROWS = 4
#: Shingles of the bucket members in one block; blocks are compared two at a time.
BLOCK_SHINGLES = 300_000
#: Members of one block, whose comparison takes memory for each pair of them.
BLOCK_MEMBERS = 2000
_U = np.uint64


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, an empty one has none."""
    words = split_words(texts)
    hashes = words.hashes
    rolled = np.zeros(max(0, len(hashes) - size + 1), _U)
    for i in range(size):
        rolled = mix(rolled + hashes[i : i + len(rolled)] + _U(i))
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        else:
            whole = np.zeros(1, _U)
            for i, word in enumerate(hashes[a:b]):
                whole = mix(whole + word + _U(i + 101))
            out.append(whole[: min(1, b - a)])
    return out


def _second_permutation(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` MinHash coordinates of one set, from two permutations of the 32-bit numbers."""
    scattered = (shingles >> _U(32)).astype(np.uint32)  # shingle hashes are mixed: their high half is scattered
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    low = np.full(length, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(scattered), 512):
        np.minimum(low, _second_permutation(scattered[i : i + 512] + shifts).min(axis=1), out=low)
    return low


def sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Set size, set identity, short signature and band hashes of every document."""

    def columns(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch.column("text"), size)
        full = np.stack([signature(s, bands * rows) for s in sets])
        keys = np.broadcast_to(mix(np.arange(bands, dtype=_U)), (len(sets), bands))
        for i in range(rows):
            keys = mix(keys + full[:, i::rows])
        short = (full & np.uint32(0xFF)).astype(np.uint8)
        filled = [len(s) > 0 for s in sets]
        return [
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([np.array([s.sum(), mix(s + _U(1)).sum()]).tobytes() for s in sets], pa.binary()),
            pa.array([s.tobytes() for s in short], pa.binary()),
            pa.array([k if f else None for k, f in zip(keys.view(np.int64), filled)], pa.list_(pa.int64())),
        ]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, set_key binary, signature binary, bands array<bigint>"
    return map_texts(docs.select("doc_id", "text"), columns, schema)


def _agreement_needed(length: int, similarity: int) -> int:
    """Equal coordinates that a pair at the threshold has in all but one of some ten million cases."""
    share = similarity / 100
    return int(length * share - 5.2 * (length * share * (1 - share)) ** 0.5)


def _plausible(pairs: DataFrame, similarity: int, length: int) -> DataFrame:
    """Pairs (a, b) whose set sizes and signatures allow the similarity."""
    needed = _agreement_needed(length, similarity)

    def keep(batches):
        for batch in batches:
            sides = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, length) for c in ("sa", "sb")
            ]
            close = (sides[0] == sides[1]).sum(1) >= needed
            yield batch.select(["a", "b"]).filter(pa.array(close))

    kind = pairs.schema["a"].dataType.simpleString()
    sized = pairs.where(f"100 * least(na, nb) >= {similarity} * greatest(na, nb)")
    return sized.mapInArrow(keep, f"a {kind}, b {kind}").distinct()


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Complete shingle sets of the documents in ``nodes (doc_id)``."""
    flags = key_filter(nodes, filter_bit("doc_id"))

    def columns(batch: pa.RecordBatch) -> list:
        batch = batch.filter(pa.array(passes(flags, batch.column("bit").to_numpy())))
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
        return [batch.column("doc_id"), pa.array(sets, pa.binary())]

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where("doc_id is not null").select("doc_id", "text", filter_bit("doc_id").alias("bit"))
    return map_texts(known, columns, f"doc_id {kind}, shingles binary").join(nodes, "doc_id", "left_semi")


def _confirm(docs: DataFrame, pairs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs whose complete shingle sets are similar enough."""
    pairs = stored(pairs, "candidates")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size), "sets")

    def similar(batches):
        for batch in batches:
            close = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), _U) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                close.append(100 * both >= similarity * (len(left) + len(right) - both) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(similar, f"a {kind}, b {kind}")
    )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = np.cumsum(times > 1) - 1
    keep = times[shingle] > 1
    member, shingle = member[keep], repeated[shingle[keep]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(repeated[-1]) + 1, 4096):
        a, b = np.searchsorted(shingle, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[member[a:b], shingle[a:b] - start] = 1
        common += has @ has.T
    return common


def _link_blocks(similarity: int):
    """Compare all members of each cell exactly; return links enough to connect what is connected."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby(["band", "cell"]):
            if len(cell) < 2 or cell["root"].nunique() < 2:
                continue
            sets = [np.frombuffer(s, _U) for s in cell["shingles"]]
            n, node = np.array([len(s) for s in sets]), cell["node"].to_numpy()
            group = np.unique(cell["root"], return_inverse=True)[1]
            common = _common(sets)
            linked = 100 * common >= similarity * (n[:, None] + n - common)
            for i in range(len(sets)):
                for j in np.flatnonzero(linked[i] & (group != group[i])):
                    if group[i] != group[j]:
                        found.append(sorted((node[i], node[j])))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return link


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group documents that a chain of similar pairs connects.

    Two documents are linked when ``100 * common >= similarity * all`` over their distinct
    shingles of ``shingle_words`` white-space separated, lower-cased words. A shorter text is
    one shingle; null and blank texts have none and are linked with nothing. One row per
    input row: ``doc_id, n_shingles, component_id`` (the smallest doc_id of the group) and
    ``kept``, true where the two are equal. Rows that repeat a doc_id are one document with
    several texts. A row without doc_id is linked with nothing, has no component and is kept.
    With the default bands a pair at the threshold is missed about once in twenty million.
    """
    length = bands * band_rows
    all_rows = stored(sketches(docs, shingle_words, bands, band_rows), "sketches")
    known = all_rows.where("doc_id is not null and n_shingles > 0")
    # Documents with equal sets are one node, named by their smallest doc_id.
    nodes = known.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"))
    unique = known.join(nodes.withColumnRenamed("node", "doc_id"), ["set_key", "n_shingles", "doc_id"], "left_semi")
    unique = unique.withColumnRenamed("doc_id", "node").withColumnRenamed("n_shingles", "n")
    # Buckets that several nodes share, with their members; then what is known of each member.
    members = unique.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "band").join(unique.select("node", "n", "signature"), "node")
    members = stored(members, "buckets")
    node = F.struct(F.xxhash64("node").alias("order"), "node", "n", "signature")
    other = F.struct(F.xxhash64("node", F.lit(1)).alias("order"), "node", "n", "signature")
    heads = members.groupBy("band").agg(F.array(F.min(node), F.min(other)).alias("heads"))
    star = members.join(heads, "band").select("*", F.explode("heads").alias("head")).where("node != head.node")
    star = star.select(
        F.least("node", "head.node").alias("a"),
        F.greatest("node", "head.node").alias("b"),
        F.col("n").alias("na"),
        F.col("head.n").alias("nb"),
        F.col("signature").alias("sa"),
        F.col("head.signature").alias("sb"),
    )
    links = stored(_confirm(docs, _plausible(star, similarity, length), shingle_words, similarity), "confirmed")
    roots = connected_components(links)

    # What is left: buckets whose members are not yet all connected.
    left = members.where("size > 2").join(roots, "node", "left").select("band", "node", "n", F.coalesce("root", "node").alias("root"))
    weight = F.greatest(F.col("n"), F.lit(BLOCK_SHINGLES / BLOCK_MEMBERS))
    split = left.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum(weight).alias("total"))
    left = stored(left.join(split.where("low < high"), "band"), "open_buckets")
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.least(i, block) * blocks + F.greatest(i, block))
    sets = _sets(docs, left.select(F.col("node").alias("doc_id")).distinct(), shingle_words)
    # Buckets of one block share groups; every cell of a larger one is a group, so no group outgrows two blocks by much.
    small = F.col("total") <= BLOCK_SHINGLES
    n_shared = int((left.where(small).agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    group = F.when(small, F.struct(F.pmod(F.xxhash64("band"), F.lit(n_shared)).alias("at"), F.lit(-1).alias("cell")))
    group = group.otherwise(F.struct(F.col("band").alias("at"), F.col("cell")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rest = (
        left.select("band", "node", "root", "total", F.explode(cells).alias("cell"))
        .select("band", "node", "root", "cell", group.alias("group"))
        .join(sets.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("group.at", "group.cell")
        .applyInPandas(_link_blocks(similarity), f"a {kind}, b {kind}")
    )
    links = links.unionByName(rest)
    roots = connected_components(links)
    classes = nodes.join(roots, "node", "left").select("set_key", "n_shingles", F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        all_rows.select("doc_id", "n_shingles", "set_key")
        .join(classes, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on shingles of four words."""
    return near_duplicates(documents(spark, tables), shingle_words=4)
