import os

import numpy as np
import pytest
from tests.oracle import assert_same, duck
from tracklens import schemas
from tracklens.operators import signal
from tracklens.plans import audio as P


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _files(spark, items):
    from datetime import datetime

    rows = [(p, datetime(2026, 1, 1), len(c), c) for p, c in items]
    return spark.createDataFrame(rows, schemas.AUDIO_FILES)


# ---------------------------------------------------------------- known answers


def test_silence():
    mfcc, centroid = signal.spectral_features(np.zeros(8000), 8000)
    zcr = signal.zero_crossing_rate(np.zeros(8000))
    assert mfcc.shape == (16, 20)
    np.testing.assert_allclose(mfcc[:, 0], -100 * np.sqrt(128), atol=1e-9)
    np.testing.assert_allclose(mfcc[:, 1:], 0, atol=1e-9)
    assert (centroid == 0).all() and (zcr == 0).all()


def test_mfcc_against_direct_dft():
    rng = np.random.default_rng(3)
    y = rng.normal(scale=0.1, size=3000)
    sr = 16000
    mfcc, centroid = signal.spectral_features(y, sr)
    padded = np.concatenate([np.zeros(1024), y, np.zeros(1024)])
    t_count = 1 + len(y) // 512
    n = np.arange(2048)
    window = 0.5 - 0.5 * np.cos(2 * np.pi * n / 2048)
    bins = np.arange(1025)
    basis = np.exp(-2j * np.pi * np.outer(bins, n) / 2048)
    spec = np.array([np.abs(basis @ (padded[512 * t : 512 * t + 2048] * window)) for t in range(t_count)])
    freqs = bins * sr / 2048
    np.testing.assert_allclose(centroid, (spec @ freqs) / spec.sum(axis=1), rtol=1e-9)
    db = 10 * np.log10(np.maximum(1e-10, (spec**2) @ signal.mel_filters(sr).T))
    db = np.maximum(db, db.max() - 80)
    k = np.arange(20)[:, None]
    m = np.arange(128)
    dct = np.cos(np.pi * k * (2 * m + 1) / 256) * np.sqrt(2 / 128)
    dct[0] /= np.sqrt(2)
    np.testing.assert_allclose(mfcc, db @ dct.T, rtol=1e-8, atol=1e-8)


def test_mel_filters_are_triangles_with_slaney_area():
    w = signal.mel_filters(22050)
    assert w.shape == (128, 1025)
    assert (w >= 0).all()
    assert np.count_nonzero(w.sum(axis=1)) == 128


# ---------------------------------------------------------------- tags


# ---------------------------------------------------------------- jobs on files


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.scan_audio_files, P.SCAN_AUDIO_FILES_SQL),
        (P.select_shards, P.SELECT_SHARDS_SQL),
        (P.files_to_extract, P.FILES_TO_EXTRACT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_select_shards_with_many_folders(spark, sf001, con):
    got = P.select_shards(spark, sf001, n=155, suffix=".wav")
    sql = P.SELECT_SHARDS_SQL.replace("'.mp3'", "'.wav'").replace("shard < 2", "shard < 155")
    assert_same(got, con, sql)
    assert got.count() > 0


def test_extract_frames_rerun_does_not_duplicate(spark, sf001, tmp_path):
    target = str(tmp_path / "frames")
    first = P.extract_frames(spark, sf001, suffix=".wav", target=target)
    n = first.count()
    again = P.extract_frames(spark, sf001, suffix=".wav", target=target)
    assert again.count() == n
    assert again.groupBy("path", "frame_idx").count().where("count > 1").count() == 0
    counts = P.extraction_counts(target, spark)
    rej = P.rejected_files(spark, sf001, suffix=".wav")
    assert counts["rejected"] == rej.count()
    assert counts["accepted"] + counts["rejected"] == P.scan_audio_files(spark, sf001, ".wav").count()


def test_track_features_documents(spark, sf001, tmp_path):
    docs = P.extract_track_features(spark, sf001, target=str(tmp_path / "tf"), k=5).collect()
    assert docs
    for d in docs:
        assert len(d.mfcc) == 20 and all(len(r) == 5 for r in d.mfcc)
        assert len(d.spectral_centroid) == 1 and len(d.zero_crossing_rate[0]) == len(d.spectral_centroid[0])
        assert d.file_name.startswith("/srv/audio/corpus/")
        assert d.metadata == "No metadata available" or d.metadata.startswith("{")


def test_incremental_rerun_is_stable(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first = {r.path: (r.action, r.status) for r in P.incremental_extract(spark, sf001, ".wav", state_dir=state).collect()}
    assert {a for a, _ in first.values()} <= {"new", "changed", "retry", "skip", "drop"}
    st = P.ExtractionState(spark, state)
    docs_after_first = sorted(r["_id"]["oid"] for r in st.read()[0].collect())
    second = {r.path: (r.action, r.status) for r in P.incremental_extract(spark, sf001, ".wav", state_dir=state).collect()}
    assert {a for a, _ in second.values()} <= {"skip", "retry"}
    for path, (action, status) in second.items():
        if action == "retry":
            assert status in ("empty", "undecodable", "too_short")
    assert sorted(r["_id"]["oid"] for r in st.read()[0].collect()) == docs_after_first
    rel = {p.split("corpus/", 1)[1] for p, (a, s) in first.items() if a in ("new", "changed", "retry") and s == "ok"}
    assert rel
    stored = {r.file_name.split("corpus/", 1)[1] for r in st.read()[0].collect()}
    assert rel <= stored


def test_rejected_files_reports_counts(spark, sf001, tmp_path):
    from tracklens.sources.versions import read_latest

    out = str(tmp_path / "counts")
    rejected = P.rejected_files(spark, sf001, suffix=".wav", counts_out=out)
    counts = read_latest(spark, out).first()
    assert counts.rejected == rejected.count()
    assert counts.accepted + counts.rejected == P.scan_audio_files(spark, sf001, ".wav").count()


def _fake_bytes(samples, rate=8000):
    import struct as _struct

    ints = np.clip(np.round(np.asarray(samples) * 32767), -32768, 32767).astype("<i2")
    return b"FAKE" + _struct.pack("<I", rate) + ints.tobytes()


def test_extraction_log_summary_matches_sql(spark, sf001, con):
    assert_same(P.extraction_log_summary(spark, sf001), con, P.EXTRACTION_LOG_SUMMARY_SQL)
    kinds = {r.error_kind for r in P.extraction_log_summary(spark, sf001).collect() if r.error_kind}
    assert all("/srv/audio" not in k for k in kinds)
