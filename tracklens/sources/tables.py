"""Reading the service's Parquet tables from a folder, with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens import schemas
from tracklens.sources.versions import latest_version


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; known tables get their declared schema.

    Of a known table that jobs here have written, that is its latest committed version.
    """
    path = table_path(root, name)
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(latest_version(spark, path) or path)
