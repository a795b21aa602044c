"""Prefix trie of conversations: which openings conversations share, and what sharing them saves.

Equal conversations collapse into one sequence with a weight first, so a conversation
that millions repeat counts as one row from then on. Sequences that are a proper prefix of
no other one are the leaves. Every node of the trie is then an aggregate over the prefixes
of the weighted sequences. Prefixes are compared by 128-bit digests; no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.frames import stored
from tracklens.session import prepare

#: Ends of one sequence that are written as text together.
PIECE = 1 << 16
_STEP = "struct<node:binary,parent:binary,rest:bigint>"


def gather_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """One row per conversation of a table of turns (``conv_id, turn, role, text``), with its turns in order.

    Turns without a number come first; equal numbers are ordered by role, then text. Null
    roles and texts become empty. Rows without ``conv_id`` belong to no conversation and are
    left out. ``keys`` are further columns to group by, which must be the same in all of a
    conversation's rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.where("conv_id is not null").groupBy(*keys, "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def _steps(turns: pa.ListScalar) -> list[dict]:
    """The prefixes of one conversation, shortest first: digest, parent's digest, and code points from its last text on."""
    state = hashlib.blake2b(digest_size=16)
    steps, points = [{"node": state.digest(), "parent": None}], [0]
    for turn in turns.as_py() or []:
        for part in (turn["role"] or "", turn["text"] or ""):
            data = part.encode("utf-8", "surrogatepass")
            state.update(len(data).to_bytes(8, "big") + data)
        steps.append({"node": state.digest(), "parent": steps[-1]["node"]})
        points.append(len(turn["text"] or ""))
    rest = 0
    for step, own in zip(reversed(steps), reversed(points)):
        rest += own
        step["rest"] = rest
    return steps


def _sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the digest of the whole conversation, and its prefixes."""
    prepare(conversations.sparkSession)
    kind = pa.list_(pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("rest", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [_steps(turns) for turns in batch.column("turns")]
            columns = [batch.column("conv_id"), pa.array([s[-1]["node"] for s in steps], pa.binary()), pa.array(steps, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "sequence", "steps"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.select("conv_id", "turns").mapInArrow(run, f"conv_id {id_type}, sequence binary, steps array<{_STEP}>")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations (conv_id, turns array<struct<role, text>>)``: its nodes, and where each one ends.

    A node is a distinct sequence of first turns; the root is the empty one. Nodes:
    ``node`` (digest), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members, repeated rows each counted), ``n_children``, ``n_leaves`` (childless
    nodes at or below it) and ``saved_tokens``: code points that storing every node of its
    subtree once saves. Ends: ``node, conv_id`` of every conversation that stops there.
    Conversations without turns end at the root. An empty table has no nodes.
    """
    rows = stored(_sequences(conversations), "sequences")
    weighted = rows.groupBy("sequence").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("steps").alias("steps"))
    weighted = stored(weighted, "weighted_sequences")
    inner = weighted.select(F.explode("steps.parent").alias("sequence")).where("sequence is not null").distinct()
    leaves = weighted.join(inner, "sequence", "left_anti").select("sequence", F.lit(1).alias("leaf"))
    prefixes = weighted.join(leaves, "sequence", "left").select("*", F.posexplode("steps").alias("depth", "step"))
    nodes = stored(
        prefixes.groupBy("step.node").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").cast("long").alias("depth"),
            F.max("step.parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.min("sequence").alias("owner"),
        ),
        "trie_nodes",
    )
    # Each node belongs to one sequence through it; a sequence's own nodes are the last ones of its path.
    opened = nodes.groupBy(F.col("owner").alias("sequence")).agg(F.min("depth").cast("int").alias("opens"))
    once = F.coalesce(F.expr("steps[greatest(depth, opens)].rest"), F.lit(0))
    saved = (
        weighted.join(opened, "sequence", "left")
        .select("*", F.posexplode("steps").alias("depth", "step"))
        .select("step.node", (F.col("weight") * F.col("step.rest") - F.when(F.col("opens").isNotNull(), once).otherwise(0)).alias("saved"))
        .groupBy("node")
        .agg(F.sum("saved").alias("saved_tokens"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = (
        nodes.join(saved, "node")
        .join(children, "node", "left")
        .join(parents, "parent", "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    )
    return full, rows.select(F.col("sequence").alias("node"), "conv_id")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Stretches of rows with the same ``node`` of sorted batches."""
    for batch in batches:
        nodes = batch.column("node").to_pylist()
        start = 0
        for i in range(1, len(nodes) + 1):
            if i == len(nodes) or nodes[i] != nodes[start]:
                yield nodes[start], batch.slice(start, i - start)
                start = i


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids are sorted and written as text in ranges, so a sequence that very many
    conversations share is spread over tasks; one task then hashes its few long pieces.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, run in _runs(batches):
            for start in range(0, run.num_rows, PIECE):
                ids = run.column("conv_id").slice(start, PIECE).to_pylist()
                yield pa.RecordBatch.from_pylist([{"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for node, run in _runs(batches):
            if node != current:
                if state:
                    done.append({"node": current, "ends_sha256": state.hexdigest()})
                current, state = node, hashlib.sha256()
            else:
                state.update(b",")
            for i, piece in enumerate(run.column("ids")):
                state.update((b"," if i else b"") + piece.as_py().encode())
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if state:
            done.append({"node": current, "ends_sha256": state.hexdigest()})
            yield pa.RecordBatch.from_pylist(done)

    id_type = ends.schema["conv_id"].dataType.simpleString()
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(write, f"node binary, first {id_type}, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(conversations: DataFrame) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there, instead of the list of them."""
    nodes, ends = prefix_trie(conversations)
    report = nodes.join(ends_digests(ends), "node", "left").drop("node")
    return report.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
