"""Compare the song feed, the audio corpus and the stored documents file by file."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracklens.functions.metadata import tags_struct
from tracklens.functions.paths import rel_path
from tracklens.plans.sql import rel_path_sql, tag_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table

COMPARED_TAGS = ("title", "artist", "album", "genre")


@F.pandas_udf(StringType())
def comparable(values: pd.Series) -> pd.Series:
    """Tag text without case, outer white space and differences of Unicode composition; NULL becomes ``""``."""
    return values.map(lambda v: "" if v is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).strip().lower()))


def reconcile_library(spark: SparkSession, root: str) -> DataFrame:
    """One row per file that the catalog, the corpus or the documents name: where it is found,
    and which tags of its newest document agree with none of its catalog rows."""
    prepare(spark)
    catalog = read_table(spark, root, "track_catalog").where(F.col("file").isNotNull())
    audio = read_table(spark, root, "audio_files").select(rel_path("path").alias("rel_path"))
    docs = read_table(spark, root, "feature_docs").select(
        rel_path("file_name").alias("rel_path"), F.col("_id.oid").alias("oid"), "metadata"
    )
    stored = (
        docs.where(F.col("rel_path").isNotNull())
        .groupBy("rel_path")
        .agg(F.count(F.lit(1)).alias("documents"), F.max_by(F.struct("metadata"), "oid").alias("newest"))
        .withColumn("tags", tags_struct("newest.metadata"))
        .select("rel_path", "documents", *[comparable(F.col(f"tags.{t}")).alias(f"doc_{t}") for t in COMPARED_TAGS])
    ).checkpoint()
    songs = catalog.select(F.col("file").alias("rel_path"), "track_id", *[comparable(t).alias(t) for t in COMPARED_TAGS])
    matched = songs.join(stored, "rel_path", "left").groupBy("rel_path").agg(
        F.count_distinct("track_id").alias("tracks"),
        *[F.max(F.col(t) == F.col(f"doc_{t}")).alias(f"same_{t}") for t in COMPARED_TAGS],
    )
    audio = audio.where(F.col("rel_path").isNotNull()).distinct().withColumn("has_audio", F.lit(True))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"same_{t}"), F.lit(t)) for t in COMPARED_TAGS]))
    return (
        matched.join(stored.select("rel_path", "documents"), "rel_path", "full")
        .join(audio, "rel_path", "full")
        .select(
            "rel_path",
            F.coalesce("tracks", F.lit(0)).alias("tracks"),
            F.coalesce("has_audio", F.lit(False)).alias("has_audio"),
            F.coalesce("documents", F.lit(0)).alias("documents"),
            F.coalesce(differing, F.array().cast("array<string>")).alias("differing"),
        )
    )


def _comparable_sql(value: str) -> str:
    return f"nfc_normalize(lower(regexp_replace(nfc_normalize(coalesce({value}, '')), '^\\s+|\\s+$', '', 'g')))"


_DIFFERING = ", ".join(
    f"CASE WHEN NOT bool_or({_comparable_sql('c.' + t)} = {_comparable_sql('d.' + t)}) THEN '{t}' END" for t in COMPARED_TAGS
)

RECONCILE_LIBRARY_SQL = f"""
WITH f AS (SELECT {rel_path_sql('file_name')} AS rel_path, _id.oid AS oid, metadata FROM feature_docs),
d AS (
    SELECT rel_path, documents, {', '.join(f'{tag_sql(t)} AS {t}' for t in COMPARED_TAGS)}
    FROM (SELECT *, count(*) OVER (PARTITION BY rel_path) AS documents,
                 row_number() OVER (PARTITION BY rel_path ORDER BY oid DESC) AS r FROM f WHERE rel_path IS NOT NULL)
    WHERE r = 1
),
a AS (SELECT DISTINCT {rel_path_sql('path')} AS rel_path FROM audio_files),
paths AS (SELECT file AS rel_path FROM track_catalog UNION SELECT rel_path FROM d UNION SELECT rel_path FROM a)
SELECT p.rel_path, count(DISTINCT c.track_id) AS tracks, p.rel_path IN (SELECT rel_path FROM a WHERE rel_path IS NOT NULL) AS has_audio,
       coalesce(max(d.documents), 0) AS documents,
       CASE WHEN count(c.track_id) = 0 OR count(d.rel_path) = 0 THEN []
            ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS differing
FROM paths p LEFT JOIN track_catalog c ON c.file = p.rel_path LEFT JOIN d ON d.rel_path = p.rel_path
WHERE p.rel_path IS NOT NULL GROUP BY p.rel_path
"""
