"""Jobs over the stored frame table (``track_frames``): validation, the global
scaler and PCA that choose k, per-track scaling and PCA, and the documents built
from frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import frames as FR
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import read_table
from tracklens.sources.versions import write_version


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_frames")


def _valid_sql(c: str) -> str:
    return f"coalesce(len({c}) = 20 AND list_bool_and(list_transform({c}, lambda x: x IS NOT NULL AND NOT isnan(x))), false)"


DISTINCT_FRAMES_CTE = "d AS (SELECT DISTINCT track_id, frame_idx, mfcc, centroid, zcr FROM track_frames)"


def validate_frames(spark: SparkSession, root: str, k: int = 19, clean: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Verdict per (track_id, frame_idx); the clean frames (one row per key) and the
    quarantined keys with their reasons are written as tables."""
    prepare(spark)
    frames = _frames(spark, root)
    verdicts = FR.validate_frames(frames, k).checkpoint()
    write_version(FR.clean_frames(frames, verdicts), clean or work_dir(spark, "frames_clean"))
    write_version(verdicts.where(F.col("reason") != "ok"), quarantine or work_dir(spark, "frames_quarantine"))
    return verdicts


VALIDATE_FRAMES_SQL = f"""
WITH per_key AS (
    SELECT track_id, frame_idx, count(*) AS copies,
           count(DISTINCT {{'m': mfcc, 'c': centroid, 'z': zcr}}) AS versions,
           max(CASE WHEN {_valid_sql('mfcc')} THEN 0 ELSE 1 END) AS bad
    FROM track_frames GROUP BY track_id, frame_idx
),
per_track AS (
    SELECT track_id, count(*) AS t, min(frame_idx) AS lo, max(frame_idx) AS hi FROM per_key GROUP BY track_id
)
SELECT k.track_id, k.frame_idx, k.copies, k.versions,
       CASE WHEN bad = 1 THEN 'bad_mfcc' WHEN versions > 1 THEN 'conflict'
            WHEN lo <> 0 OR hi <> t - 1 THEN 'gap' WHEN t < 19 THEN 'too_short' ELSE 'ok' END AS reason
FROM per_key k JOIN per_track USING (track_id)
"""


def standardize_frames(spark: SparkSession, root: str) -> DataFrame:
    """The pooled z-score scaler: n, mean and population deviation per coefficient."""
    return FR.standardize_frames(_frames(spark, root))


STANDARDIZE_FRAMES_SQL = f"""
WITH {DISTINCT_FRAMES_CTE},
p AS (SELECT mfcc FROM d WHERE {_valid_sql('mfcc')}),
e AS (SELECT CAST(generate_subscripts(mfcc, 1) - 1 AS INTEGER) AS coef, unnest(mfcc) AS x FROM p)
SELECT coef, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std FROM e GROUP BY coef
"""


def pca_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance spectrum of the 20 components of the pooled frames."""
    return FR.pca_spectrum(_frames(spark, root))


def choose_components(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """The component count k that keeps ``threshold`` of the variance."""
    return FR.choose_components(FR.pca_spectrum(_frames(spark, root)), threshold)


def standardize_per_track(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of each coefficient over its own track's frames."""
    return FR.standardize_per_track(_frames(spark, root))


_KEEP_TRACKS_CTE = f"""{DISTINCT_FRAMES_CTE},
kk AS (
    SELECT track_id, frame_idx, count(*) AS v, max(CASE WHEN {_valid_sql('mfcc')} THEN 0 ELSE 1 END) AS bad
    FROM d GROUP BY track_id, frame_idx
)"""

_M = ", ".join(f"avg(mfcc[{j}])" for j in range(1, 21))
_S = ", ".join(f"stddev_pop(mfcc[{j}])" for j in range(1, 21))

STANDARDIZE_PER_TRACK_SQL = f"""
WITH {_KEEP_TRACKS_CTE},
keep AS (SELECT track_id FROM kk GROUP BY track_id HAVING max(v) = 1 AND max(bad) = 0),
r AS (SELECT * FROM d WHERE track_id IN (SELECT track_id FROM keep)),
st AS (SELECT track_id, [{_M}] AS m, [{_S}] AS s FROM r GROUP BY track_id)
SELECT r.track_id, r.frame_idx,
       list_transform(range(1, 21), lambda j: CASE WHEN s[j] = 0 THEN 0.0 ELSE (mfcc[j] - m[j]) / s[j] END) AS z
FROM r JOIN st USING (track_id)
"""


def pca_per_track(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """20 x k per-track PCA scores; k from the pooled spectrum unless given."""
    prepare(spark)
    frames = _frames(spark, root)
    if k is None:
        k = FR.components_for(frames)
    return FR.pca_per_track(frames, k)


def minmax_per_track(spark: SparkSession, root: str) -> DataFrame:
    """Centroid and zero-crossing series scaled into [0, 1] within each track."""
    return FR.minmax_per_track(_frames(spark, root))


MINMAX_PER_TRACK_SQL = f"""
WITH {_KEEP_TRACKS_CTE},
keep AS (SELECT track_id FROM kk GROUP BY track_id HAVING max(v) = 1),
r AS (SELECT * FROM d WHERE track_id IN (SELECT track_id FROM keep)),
st AS (SELECT track_id, min(centroid) AS cl, max(centroid) AS ch, min(zcr) AS zl, max(zcr) AS zh
       FROM r GROUP BY track_id)
SELECT r.track_id, r.frame_idx,
       CASE WHEN centroid IS NULL THEN NULL WHEN ch = cl THEN 0.0 ELSE (centroid - cl) / (ch - cl) END
           AS centroid_scaled,
       CASE WHEN zcr IS NULL THEN NULL WHEN zh = zl THEN 0.0 ELSE (zcr - zl) / (zh - zl) END AS zcr_scaled
FROM r JOIN st USING (track_id)
"""


def frames_to_documents(
    spark: SparkSession,
    root: str,
    k: int | None = None,
    target: str | None = None,
    threshold: float = 0.95,
) -> DataFrame:
    """Build and store one nested document per track from the frame table.

    Every run writes the whole documents table as a new version of ``target``, so a
    change of k rebuilds every document; tracks with fewer than k frames are
    written to a report beside it (``<target>_too_short``).
    """
    prepare(spark)
    frames = _frames(spark, root)
    if k is None:
        k = FR.components_for(frames, threshold)
    target = target or work_dir(spark, "frame_documents")
    docs = FR.frames_to_documents(frames, k)
    path = write_version(docs, target)
    write_version(FR.too_short_tracks(frames, k), target.rstrip("/") + "_too_short")
    return spark.read.parquet(path)
