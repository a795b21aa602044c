"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the number its normalised bytes spell in base 256, modulo a
prime. Fingerprints of neighbouring pieces combine by length-shifted arithmetic,
``F(ab) = F(a) * 256^len(b) + F(b)``, so a huge document is hashed a chunk at a time,
in any order, without a number as long as the text. Texts with equal fingerprints and
lengths are then compared chunk by chunk: each task keeps only the smallest and the
largest version of a chunk it has seen, so a group of any size sends two rows per task
and chunk to the comparison.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, map_texts, stored

#: A safe prime below 2^63, so that powers of 256 repeat only after about 2^62 bytes.
MODULUS = 9223372036854771239
CHUNK_BYTES = 1 << 16
_SPACES = b" \t\n\x0b\x0c\r"


def chunk_fingerprint(chunk: bytes, modulus: int = MODULUS) -> int:
    return int.from_bytes(chunk, "big") % modulus


@functools.lru_cache(maxsize=1 << 16)
def _shift(length: int, modulus: int) -> int:
    return pow(256, length, modulus)


def combine(left: int, right: int, right_length: int, modulus: int = MODULUS) -> int:
    """The fingerprint of two texts put together, from their own fingerprints."""
    return (left * _shift(right_length, modulus) + right) % modulus


def chunks(data: bytes) -> list[bytes]:
    """Pieces of ``CHUNK_BYTES``; an empty text is one empty piece."""
    return [data[i : i + CHUNK_BYTES] for i in range(0, max(1, len(data)), CHUNK_BYTES)]


def text_fingerprint(pieces: list[bytes], modulus: int = MODULUS) -> int:
    return functools.reduce(
        lambda left, piece: combine(left, chunk_fingerprint(piece, modulus), len(piece), modulus), pieces, 0
    )


def _normalised(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass").translate(None, _SPACES) for t in texts.to_pylist()]


def fingerprints(docs: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """Fingerprint, length, SHA-256 and original code points of every document."""

    def columns(batch: pa.RecordBatch) -> list:
        texts = _normalised(batch.column("text"))
        return [
            batch.column("doc_id"),
            pa.array([text_fingerprint(chunks(t), modulus) for t in texts], pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pc.utf8_length(batch.column("text")).cast(pa.int64()).fill_null(0),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, fingerprint bigint, n_bytes bigint, n_chars bigint, text_sha256 string"
    return map_texts(docs.select("doc_id", "text"), columns, schema)


def false_matches(docs: DataFrame, repeated: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """The repeated (fingerprint, n_bytes) pairs that stand for more than one text."""

    def columns(batch: pa.RecordBatch) -> list:
        rows = []
        for text in _normalised(batch.column("text")):
            pieces = chunks(text)
            value = text_fingerprint(pieces, modulus)
            rows += [(value, len(text), i, piece) for i, piece in enumerate(pieces)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

    schema = "fingerprint bigint, n_bytes bigint, chunk_no bigint, chunk binary"
    keys = ["fingerprint", "n_bytes"]
    return (
        map_texts(docs.select("text"), columns, schema)
        .join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*keys, "chunk_no")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low != high")
        .select(*keys)
        .distinct()
    )


def exact_duplicates(docs: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256`` and the
    fingerprint. Of equal texts the one with the most code points stays, then the one
    with the smallest doc_id. Null texts count as empty, and all empty texts are equal.
    A null doc_id stays only if its group has no other; of rows that repeat both id and
    text exactly one is kept. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, modulus).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    keys = ["fingerprint", "n_bytes"]
    repeated = stored(rows.groupBy(*keys).count().where("count > 1"), "repeated")
    clashes = false_matches(docs, repeated, modulus).withColumn("clash", F.lit(True))
    # Different texts under one fingerprint are told apart by their SHA-256.
    rows = rows.join(clashes, keys, "left").withColumn("variant", F.when(F.col("clash"), F.col("text_sha256")))
    order = F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = (
        rows.groupBy(*keys, F.coalesce("variant", F.lit("")).alias("variant"))
        .agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    )
    rows = rows.withColumn("variant", F.coalesce("variant", F.lit("")))
    return rows.join(groups, [*keys, "variant"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "fingerprint",
    )


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(documents(spark, tables))
