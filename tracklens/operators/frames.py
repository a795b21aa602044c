"""Statistics over stored per-frame features (``track_frames``).

Per-frame rows are (track_id, frame_idx, mfcc[20], centroid, zcr). Re-runs may have
appended whole blocks again, so exact repeats count once everywhere. Every fitted
statistic is a partial aggregate (map-side combine), so a long track or a hot key
never has to fit in one task; only the 20 x 20 matrices reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_COEF = 20


def valid_mfcc(col: Column | str = "mfcc") -> Column:
    """Exactly 20 values, none NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    ok = (F.size(c) == N_COEF) & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))
    return F.coalesce(ok, F.lit(False))


def pool_frames(*matrices: DataFrame, key: str = "track_id", col: str = "mfcc") -> DataFrame:
    """Long-form frames from nested 20 x T matrices: each matrix is transposed into
    one row per frame (frame_idx, 20 values), and all inputs are stacked (union all).

    Empty or NULL matrices contribute no frames.
    """
    out = None
    for m in matrices:
        usable = m.where(F.coalesce(F.size(F.get(F.col(col), 0)) > 0, F.lit(False)))
        framed = usable.select(
            key,
            F.col(col).alias("_m"),
            F.explode(F.sequence(F.lit(0), F.size(F.get(F.col(col), 0)) - 1)).alias("frame_idx"),
        ).select(
            key,
            F.col("frame_idx").cast("int").alias("frame_idx"),
            F.transform("_m", lambda row: F.get(row, F.col("frame_idx"))).alias("mfcc"),
        )
        out = framed if out is None else out.unionByName(framed)
    return out


def distinct_frames(frames: DataFrame) -> DataFrame:
    return frames.select("track_id", "frame_idx", "mfcc", "centroid", "zcr").distinct()


def pooled_frames(frames: DataFrame) -> DataFrame:
    """The distinct rows whose mfcc is valid: the sample of the global scaler/PCA."""
    return distinct_frames(frames).where(valid_mfcc())


# ---------------------------------------------------------------- validation


def validate_frames(frames: DataFrame, k: int = 19) -> DataFrame:
    """One verdict per (track_id, frame_idx): bad_mfcc, conflict, gap, too_short, ok."""
    rows = frames.select("track_id", "frame_idx", "mfcc", "centroid", "zcr")
    per_key = rows.groupBy("track_id", "frame_idx").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("mfcc", "centroid", "zcr")).alias("versions"),
        F.max((~valid_mfcc()).cast("int")).alias("_bad"),
    )
    per_track = per_key.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("_t"),
        F.min("frame_idx").alias("_lo"),
        F.max("frame_idx").alias("_hi"),
    )
    joined = per_key.join(per_track, "track_id")
    reason = (
        F.when(F.col("_bad") == 1, "bad_mfcc")
        .when(F.col("versions") > 1, "conflict")
        .when((F.col("_lo") != 0) | (F.col("_hi") != F.col("_t") - 1), "gap")
        .when(F.col("_t") < k, "too_short")
        .otherwise("ok")
    )
    return joined.select("track_id", "frame_idx", "copies", "versions", reason.alias("reason"))


def clean_frames(frames: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per key whose verdict is ok."""
    ok = verdicts.where(F.col("reason") == "ok").select("track_id", "frame_idx")
    return distinct_frames(frames).join(ok, ["track_id", "frame_idx"], "left_semi")


# ---------------------------------------------------------------- pooled statistics


def standardize_frames(frames: DataFrame) -> DataFrame:
    """Per-coefficient n, mean and population deviation over the pooled frames."""
    pooled = pooled_frames(frames)
    coefs = pooled.select(F.posexplode("mfcc").alias("coef", "x"))
    return coefs.groupBy("coef").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
    ).select(F.col("coef").cast("int").alias("coef"), "n", "mean", "std")


MOMENTS_SCHEMA = "n long, mean array<double>, m2 array<double>, low array<double>, high array<double>"


def frame_moments(frames: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, 20 x 20 centred cross-products) of the pooled frames in one pass.

    Each partition computes its own count, means and centred cross-products with
    NumPy; the driver merges one row per partition with the parallel-moments
    formula (Chan et al.), in partition order. A coefficient whose least and greatest
    values are equal is constant: its cross-products are exactly 0, free of rounding.
    """

    def partial(batches):
        n, mean, m2 = 0, np.zeros(N_COEF), np.zeros((N_COEF, N_COEF))
        low, high = np.full(N_COEF, np.inf), np.full(N_COEF, -np.inf)
        for batch in batches:
            k = batch.num_rows
            if k == 0:
                continue
            x = batch.column("mfcc").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(k, N_COEF)
            low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
            bm = x.mean(axis=0)
            xc = x - bm
            bm2 = xc.T @ xc
            delta = bm - mean
            total = n + k
            m2 = m2 + bm2 + np.outer(delta, delta) * (n * k / total)
            mean = mean + delta * (k / total)
            n = total
        yield pa.RecordBatch.from_arrays(
            [pa.array([n], pa.int64()), pa.array([mean.tolist()], pa.list_(pa.float64())),
             *(pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (m2, low, high))],
            names=["n", "mean", "m2", "low", "high"],
        )

    parts = pooled_frames(frames).select("mfcc").mapInArrow(partial, MOMENTS_SCHEMA).collect()
    n, mean, m2 = 0, np.zeros(N_COEF), np.zeros((N_COEF, N_COEF))
    low, high = np.full(N_COEF, np.inf), np.full(N_COEF, -np.inf)
    for r in parts:
        k = int(r["n"])
        if k == 0:
            continue
        low, high = np.minimum(low, r["low"]), np.maximum(high, r["high"])
        bm, bm2 = np.array(r["mean"]), np.array(r["m2"]).reshape(N_COEF, N_COEF)
        delta = bm - mean
        total = n + k
        m2 = m2 + bm2 + np.outer(delta, delta) * (n * k / total)
        mean = mean + delta * (k / total)
        n = total
    m2[low == high, :] = 0.0
    m2[:, low == high] = 0.0
    return n, mean, m2


def frame_covariance(frames: DataFrame) -> tuple[int, np.ndarray]:
    """(n, 20 x 20 covariance with divisor n-1) of the standardized pooled frames.

    Standardizing divides by the population deviation, so the covariance of z is
    the centred cross-products over (n-1) sigma_i sigma_j; a constant coefficient
    gives a zero row and column.
    """
    n, _mean, m2 = frame_moments(frames)
    if n < 2:
        return n, np.zeros((N_COEF, N_COEF))
    sigma = np.sqrt(np.clip(np.diag(m2) / n, 0.0, None))
    scale = np.outer(sigma, sigma)
    cov = np.where(scale > 0, m2 / np.where(scale > 0, scale, 1.0), 0.0) / (n - 1)
    return n, cov


def spectrum_rows(cov: np.ndarray) -> list[tuple[int, float, float, float]]:
    values = np.linalg.eigvalsh(cov)[::-1]
    values = np.clip(values, 0.0, None)
    total = float(values.sum())
    ratios = values / total if total > 0 else np.zeros_like(values)
    cumulative = np.cumsum(ratios)
    return [(i + 1, float(values[i]), float(ratios[i]), float(cumulative[i])) for i in range(len(values))]


SPECTRUM_SCHEMA = "component int, variance double, ratio double, cumulative double"


def pca_spectrum(frames: DataFrame) -> DataFrame:
    """Explained variance of all 20 components of the standardized pooled frames."""
    spark = frames.sparkSession
    n, cov = frame_covariance(frames)
    rows = spectrum_rows(cov) if n >= 2 else []
    return spark.createDataFrame(rows, SPECTRUM_SCHEMA)


def choose_components(spectrum: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Smallest k whose cumulative ratio reaches ``threshold`` (20 when none does)."""
    reached = spectrum.where(F.col("cumulative") >= threshold)
    last = spectrum.where(F.col("component") == N_COEF)
    pick = reached.orderBy("component").limit(1).unionByName(last).orderBy("component").limit(1)
    return pick.select(
        F.col("component").cast("int").alias("k"), "cumulative", F.lit(float(threshold)).alias("threshold")
    )


def components_for(frames: DataFrame, threshold: float = 0.95) -> int:
    """k as an int for the jobs that reduce each track, by the same rule as
    ``choose_components``, picked from the 20 eigenvalues on the driver; 20 when
    there is no spectrum."""
    n, cov = frame_covariance(frames)
    if n < 2:
        return N_COEF
    for component, _variance, _ratio, cumulative in spectrum_rows(cov):
        if cumulative >= threshold:
            return component
    return N_COEF


# ---------------------------------------------------------------- per-track scaling


def usable_tracks(frames: DataFrame, require_mfcc: bool = True) -> DataFrame:
    """Track ids without conflicting frames (and, optionally, without bad mfcc)."""
    per_key = distinct_frames(frames).groupBy("track_id", "frame_idx").agg(
        F.count(F.lit(1)).alias("_v"), F.max((~valid_mfcc()).cast("int")).alias("_bad")
    )
    bad = F.max(F.col("_v") > 1)
    if require_mfcc:
        bad = bad | F.max(F.col("_bad") == 1)
    return per_key.groupBy("track_id").agg(bad.alias("_reject")).where(~F.col("_reject")).select("track_id")


def standardize_per_track(frames: DataFrame) -> DataFrame:
    """z-scores of each coefficient over its own track's frames."""
    rows = distinct_frames(frames).join(usable_tracks(frames), "track_id", "left_semi")
    stats = rows.groupBy("track_id").agg(
        F.array(*[F.avg(F.col("mfcc")[j]) for j in range(N_COEF)]).alias("_m"),
        F.array(*[F.stddev_pop(F.col("mfcc")[j]) for j in range(N_COEF)]).alias("_s"),
    )
    z = F.zip_with(
        F.zip_with(F.col("mfcc"), F.col("_m"), lambda x, mu: x - mu),
        F.col("_s"),
        lambda d, sd: F.when(sd == 0, F.lit(0.0)).otherwise(d / sd),
    )
    return rows.join(stats, "track_id").select("track_id", "frame_idx", z.alias("z"))


def minmax_per_track(frames: DataFrame) -> DataFrame:
    """Centroid and zero-crossing series scaled into [0, 1] within each track."""
    rows = distinct_frames(frames).join(usable_tracks(frames, require_mfcc=False), "track_id", "left_semi")
    stats = rows.groupBy("track_id").agg(
        F.min("centroid").alias("_cl"), F.max("centroid").alias("_ch"),
        F.min("zcr").alias("_zl"), F.max("zcr").alias("_zh"),
    )

    def scaled(x, lo, hi):
        return F.when(F.col(x).isNull(), None).when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise(
            (F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo))
        )

    return rows.join(stats, "track_id").select(
        "track_id",
        "frame_idx",
        scaled("centroid", "_cl", "_ch").alias("centroid_scaled"),
        scaled("zcr", "_zl", "_zh").alias("zcr_scaled"),
    )


# ---------------------------------------------------------------- per-track PCA

PCA_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType(), True),
        T.StructField("coef", T.IntegerType(), True),
        T.StructField("scores", T.ArrayType(T.DoubleType(), True), True),
    ]
)


def track_scores(z: np.ndarray, k: int) -> np.ndarray:
    """PCA over the time axis of one track's 20 x T standardized matrix.

    The 20 coefficient rows are the samples and the T frames the features: each
    frame column is centred over the 20 rows and projected on the k leading
    directions, each signed so that its largest-magnitude entry is positive.
    Returns the 20 x k scores.
    """
    zc = z - z.mean(axis=0, keepdims=True)
    _u, s, vt = np.linalg.svd(zc, full_matrices=False)
    directions = vt[:k]
    pivot = np.argmax(np.abs(directions), axis=1)
    signs = np.sign(directions[np.arange(len(directions)), pivot])
    signs[signs == 0] = 1.0
    directions = directions * signs[:, None]
    return zc @ directions.T


GRAM_SCHEMA = "track_id long, n long, g array<double>"
EIGEN_SCHEMA = "track_id long, n long, scores array<double>, proj array<double>"


def _gram_partials(batches):
    """Per batch and track: frame count and the 20 x 20 sum of outer products of
    the frame-centred vectors."""
    for batch in batches:
        m = batch.num_rows
        if m == 0:
            continue
        tids = batch.column("track_id").to_numpy(zero_copy_only=False)
        zc = batch.column("zc").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(m, N_COEF)
        order = np.argsort(tids, kind="stable")
        tids, zc = tids[order], zc[order]
        uniq, starts = np.unique(tids, return_index=True)
        ends = np.append(starts[1:], m)
        grams = [(zc[a:b].T @ zc[a:b]).ravel() for a, b in zip(starts, ends)]
        offsets = pa.array(np.arange(len(uniq) + 1, dtype=np.int32) * N_COEF * N_COEF)
        values = pa.array(np.concatenate(grams) if grams else np.zeros(0), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(uniq.astype(np.int64)), pa.array((ends - starts).astype(np.int64)),
             pa.ListArray.from_arrays(offsets, values)],
            names=["track_id", "n", "g"],
        )


def track_eigen(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """From one track's 20 x 20 Gram matrix G = Zc Zc^T: the 20 x k scores
    sqrt(lambda) u (before signs) and the k x 20 maps u / sqrt(lambda) that give a
    direction's entries as frame dot products (zero for a null direction)."""
    w, u = np.linalg.eigh(gram)
    w, u = w[::-1][:k], u[:, ::-1][:, :k]
    w = np.clip(w, 0.0, None)
    scores = u * np.sqrt(w)[None, :]
    tiny = 1e-12 * max(float(w.max()) if len(w) else 0.0, 1e-300)
    inv = np.where(w > tiny, 1.0 / np.sqrt(np.where(w > tiny, w, 1.0)), 0.0)
    return scores, (u * inv[None, :]).T


def _eigen_udf(k: int):
    def run(batches):
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            tids = batch.column("track_id").to_numpy(zero_copy_only=False)
            ns = batch.column("n").to_numpy(zero_copy_only=False)
            gs = batch.column("g").flatten().to_numpy(zero_copy_only=False).reshape(m, N_COEF, N_COEF)
            keep = [i for i in range(m) if ns[i] >= k]
            scores, projs = [], []
            for i in keep:
                sc, pj = track_eigen(gs[i], k)
                scores.append(sc.ravel())
                projs.append(pj.ravel())
            size = N_COEF * k
            offsets = pa.array(np.arange(len(keep) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tids[keep].astype(np.int64)),
                    pa.array(ns[keep].astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(scores) if scores else np.zeros(0))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(projs) if projs else np.zeros(0))),
                ],
                names=["track_id", "n", "scores", "proj"],
            )

    return run


PIVOT_SCHEMA = "track_id long, i int, a double, frame_idx int, v double"


def _pivot_candidates(k: int):
    """Per batch and track, each direction's largest-magnitude entry (first frame on
    a tie): v_t = zc_t . proj_i over the batch's frames, computed with NumPy."""

    def run(batches):
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            tids = batch.column("track_id").to_numpy(zero_copy_only=False)
            fidx = batch.column("frame_idx").to_numpy(zero_copy_only=False).astype(np.int64)
            zc = batch.column("zc").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(m, N_COEF)
            proj = batch.column("proj").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(m, k, N_COEF)
            v = np.einsum("nd,nkd->nk", zc, proj)
            order = np.lexsort((fidx, tids))
            tids, fidx, v = tids[order], fidx[order], v[order]
            uniq, starts = np.unique(tids, return_index=True)
            ends = np.append(starts[1:], m)
            out_t, out_i, out_a, out_f, out_v = [], [], [], [], []
            for t, a, b in zip(uniq, starts, ends):
                block = np.abs(v[a:b])
                # Frames are in frame_idx order, so argmax picks the first on a tie.
                best = np.argmax(block, axis=0)
                out_t.extend([int(t)] * k)
                out_i.extend(range(k))
                out_a.extend(block[best, np.arange(k)].tolist())
                out_f.extend(fidx[a:b][best].tolist())
                out_v.extend(v[a:b][best, np.arange(k)].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_t, pa.int64()), pa.array(out_i, pa.int32()), pa.array(out_a, pa.float64()),
                 pa.array(out_f, pa.int32()), pa.array(out_v, pa.float64())],
                names=["track_id", "i", "a", "frame_idx", "v"],
            )

    return run


def pca_per_track(frames: DataFrame, k: int) -> DataFrame:
    """20 x k scores of every kept track with at least k frames.

    The PCA runs on the time axis of each track's 20 x T standardized matrix Z: the
    20 coefficients are the samples, so each frame is centred over its 20 values.
    Every step is an aggregate over frames, so a long track never gathers in one
    task:

    1. per-partition sums of outer products of the centred frames give each
       track's 20 x 20 Gram matrix G = Zc Zc^T (the partials of a track are merged
       as a list bounded by the partition count);
    2. per track, the eigenpairs (lambda, u) of G give the scores sqrt(lambda) u and
       the direction entries v_t = zc_t . u / sqrt(lambda);
    3. a second pass finds each direction's largest-magnitude entry (the first frame
       on a tie): each batch proposes one candidate per track and direction, and
       ``max_by`` over the candidates picks it; the component is flipped so that
       this entry is positive.
    """
    z = standardize_per_track(frames)
    mean = F.aggregate("z", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(N_COEF))
    zc = (
        z.withColumn("_m", mean)
        .select("track_id", "frame_idx", F.transform("z", lambda x: x - F.col("_m")).alias("zc"))
        .checkpoint()
    )
    partials = zc.select("track_id", "zc").mapInArrow(_gram_partials, GRAM_SCHEMA)
    zero = F.array_repeat(F.lit(0.0), N_COEF * N_COEF)
    gram = partials.groupBy("track_id").agg(
        F.sum("n").alias("n"),
        F.aggregate(F.collect_list("g"), zero, lambda acc, g: F.zip_with(acc, g, lambda a, b: a + b)).alias("g"),
    )
    eigen = gram.mapInArrow(_eigen_udf(k), EIGEN_SCHEMA).checkpoint()

    joined = zc.join(eigen.select("track_id", "proj"), "track_id")
    candidates = joined.mapInArrow(_pivot_candidates(k), PIVOT_SCHEMA)
    pivots = candidates.groupBy("track_id", "i").agg(
        F.max_by("v", F.struct("a", -F.col("frame_idx"))).alias("pivot")
    )
    signs = pivots.groupBy("track_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("i", F.when(F.col("pivot") < 0, -1.0).otherwise(1.0).alias("s")))),
            lambda r: r["s"],
        ).alias("signs")
    )
    per_coef = eigen.join(signs, "track_id").select(
        "track_id", "scores", "signs", F.explode(F.sequence(F.lit(0), F.lit(N_COEF - 1))).alias("coef")
    )
    return per_coef.select(
        "track_id",
        F.col("coef").cast("int").alias("coef"),
        F.zip_with(F.slice("scores", F.col("coef") * k + 1, F.lit(k)), "signs", lambda a, b: a * b).alias("scores"),
    )


def too_short_tracks(frames: DataFrame, k: int) -> DataFrame:
    """Kept tracks with fewer than k frames: they get no document."""
    rows = distinct_frames(frames).join(usable_tracks(frames), "track_id", "left_semi")
    return rows.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_frames")).where(F.col("n_frames") < k).select(
        "track_id", "n_frames", F.lit(k).alias("k")
    )


def frames_to_documents(frames: DataFrame, k: int) -> DataFrame:
    """One nested document per track from its PCA scores and scaled series."""
    scores = pca_per_track(frames, k)
    mfcc = scores.groupBy("track_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("coef", "scores"))), lambda r: r["scores"]).alias("mfcc")
    )
    series = minmax_per_track(frames).groupBy("track_id").agg(
        F.array_sort(F.collect_list(F.struct("frame_idx", "centroid_scaled", "zcr_scaled"))).alias("_f")
    )
    return mfcc.join(series, "track_id").select(
        "track_id",
        F.lit(k).cast("int").alias("k"),
        "mfcc",
        F.array(F.transform("_f", lambda r: r["centroid_scaled"])).alias("spectral_centroid"),
        F.array(F.transform("_f", lambda r: r["zcr_scaled"])).alias("zero_crossing_rate"),
    )
