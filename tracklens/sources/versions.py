"""Writing tables without ever removing what an earlier run left behind.

A target folder holds numbered versions ``<target>/v=<n>``. A write always goes to
a version number no earlier write has used, and a version counts only once Spark
has committed it (its ``_SUCCESS`` marker exists). Readers take the latest
committed version, so a rerun replaces what readers see without deleting
anything, and a write that stopped half way is never read.

``write_once`` is for results that are fully determined by their name (one
micro-batch of a stream, one batch of documents): if a committed copy exists
the write is skipped, otherwise it goes to a fresh attempt folder
``<folder>/attempt=<id>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _jvm = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _children(spark: SparkSession, folder: str, prefix: str) -> list[tuple[str, bool]]:
    """(value, committed) of the subfolders ``<prefix><value>`` of ``folder``."""
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((name[len(prefix):], done))
    return out


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of a partition column that a written table holds."""
    return [value for value, _ in _children(spark, folder, f"{column}=")]


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(v) for v, done in _children(spark, target, "v=") if done)


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest committed version of ``target``, or None."""
    versions = committed_versions(spark, target)
    return f"{target.rstrip('/')}/v={versions[-1]}" if versions else None


def next_version(spark: SparkSession, target: str) -> int:
    used = [int(v) for v, _done in _children(spark, target, "v=")]
    return (max(used) + 1) if used else 0


def write_version(df: DataFrame, target: str, fmt: str = "parquet", partition_by=None, **options) -> str:
    """Write ``df`` as a new version of ``target``; returns its folder."""
    path = f"{target.rstrip('/')}/v={next_version(df.sparkSession, target)}"
    writer = df.write.format(fmt).options(**options).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, target: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    done = sorted(a for a, ok in _children(spark, folder, "attempt=") if ok)
    return f"{folder.rstrip('/')}/attempt={done[0]}" if done else None


def committed_attempts(spark: SparkSession, parent: str, prefix: str) -> dict[str, str]:
    """{value: attempt id} for each ``<parent>/<prefix><value>`` with a committed attempt."""
    out = {}
    for value, _ in _children(spark, parent, prefix):
        folder = f"{parent.rstrip('/')}/{prefix}{value}"
        done = sorted(a for a, ok in _children(spark, folder, "attempt=") if ok)
        if done:
            out[value] = done[0]
    return out


def write_once(df: DataFrame, folder: str, fmt: str = "parquet", partition_by=(), **options) -> str:
    """Write ``df`` to ``folder`` unless a committed copy is already there."""
    existing = committed_attempt(df.sparkSession, folder)
    if existing is not None:
        return existing
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).partitionBy(*partition_by).mode("errorifexists").save(path)
    return path
