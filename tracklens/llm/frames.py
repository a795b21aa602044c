"""Shared steps of the text operators: Arrow maps, written tables and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.tokens import SLICE_BYTES, slices
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import table_path


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def map_texts(
    docs: DataFrame, fn: Callable[[pa.RecordBatch], list], schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``fn`` to row ranges of about ``slice_bytes`` of text; it returns the output columns in schema order."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=slice_bytes):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in fn(part)]
                yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])

    names = [field.split()[0] for field in schema.split(", ")]
    positional = ", ".join(f"c{i} {field.split(None, 1)[1]}" for i, field in enumerate(schema.split(", ")))
    return docs.mapInArrow(run, positional).toDF(*names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id's text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Texts with a 0/1 label: of each class the ``rows_per_class`` rows whose id hashes lowest.

    The id list is at most twice that long, so it is broadcast to the documents' scan.
    A document labelled twice keeps its highest label.
    """
    one = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    one = one.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    picked = [
        one.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for value in (0, 1)
    ]
    ids = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").withColumnRenamed("_label", "label")


#: Size of the key filter in bits, whatever the number of keys.
FILTER_BITS = 1 << 24


def filter_bit(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_filter(keys: DataFrame, bit: Column) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` flags in which the bit of every key is set.

    Tasks drop rows whose bit is unset before a shuffle; the join that follows is exact,
    so keys that share a bit cost only time. Spark builds the bitmap in pieces of 4 KB.
    """
    parts = (
        keys.select((bit + 1).alias("bit"))  # Spark numbers bits from 1
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    flags = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for part in parts.toLocalIterator():
        flags[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return flags


def passes(flags: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the bits are set in a ``key_filter``."""
    bits = np.asarray(bits, np.int64)
    return (flags[bits // 32768, (bits % 32768) // 8] >> (bits % 8)) & 1 == 1
