"""Storing feature documents so that a repeated or resumed write changes nothing.

A batch is written, de-duplicated by ``_id.oid``, once into its own folder
``<target>/batch=<batch_id>/attempt=<id>``. Writing the same batch again finds the
committed attempt and writes nothing; a write that stopped half way left an
attempt without a commit marker, which readers ignore and the rerun leaves alone.
Readers see the committed attempt of every batch, reduced to one row per oid.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens import schemas
from tracklens.sources.versions import committed_attempts, write_once

_SAFE = re.compile(r"[^A-Za-z0-9_.-]")


def batch_folder(target: str, batch_id: str) -> str:
    return f"{target.rstrip('/')}/batch={_SAFE.sub('_', batch_id)}"


def batch_name(batch: DataFrame, target: str) -> str:
    """A name that the same rows always get: a running number, for the order of batches, and their hash."""
    row = batch.select(F.xxhash64(*batch.columns).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    content = f"{row[0]}_{int(row[1] or 0) % 2**64:016x}"
    done = committed_attempts(batch.sparkSession, target, "batch=")
    return next((name for name in done if name.endswith(f"-{content}")), f"{len(done):08d}-{content}")


def write_documents(batch: DataFrame, target: str, batch_id: str, fmt: str = "parquet", **options) -> str:
    """Write one batch of documents idempotently; returns the committed attempt folder."""
    return write_once(batch.dropDuplicates(["_id"]), batch_folder(target, batch_id), fmt, **options)


def read_documents(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """All committed batches of a document target, one row per oid (latest batch wins)."""
    attempts = list(committed_attempts(spark, target, "batch=").values())
    if not attempts:
        return spark.createDataFrame([], schemas.FEATURE_DOCS)
    df = (
        spark.read.format(fmt)
        .schema(_with_partitions(schemas.FEATURE_DOCS))
        .option("basePath", target)
        .load(target)
        .where(F.col("attempt").isin(attempts))
    )
    w = Window.partitionBy("_id.oid").orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch", "attempt")


def _with_partitions(schema):
    from pyspark.sql import types as T

    return T.StructType(
        list(schema.fields)
        + [T.StructField("batch", T.StringType(), True), T.StructField("attempt", T.StringType(), True)]
    )


def scan_features(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read exported feature documents with their explicit schema.

    In JSON exports ``metadata`` is an object for tagged files and the text
    ``No metadata available`` otherwise. Declaring it as a string keeps both: an
    object is read back as its JSON text (parsed later by the tag functions), the
    sentinel as itself.
    """
    return spark.read.format(fmt).schema(schemas.FEATURE_DOCS).options(**options).load(path)
