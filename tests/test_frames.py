import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tracklens.operators import frames as FR
from tracklens.plans import frames as P
from tracklens.sources.tables import read_table


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.validate_frames, P.VALIDATE_FRAMES_SQL),
        (P.standardize_frames, P.STANDARDIZE_FRAMES_SQL),
        (P.standardize_per_track, P.STANDARDIZE_PER_TRACK_SQL),
        (P.minmax_per_track, P.MINMAX_PER_TRACK_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def _pooled_numpy(con):
    rows = con.execute(
        "SELECT DISTINCT track_id, frame_idx, mfcc, centroid, zcr FROM track_frames"
    ).fetchall()
    x = np.array(
        [r[2] for r in rows if r[2] is not None and len(r[2]) == 20 and all(v is not None and v == v for v in r[2])]
    )
    return x


def test_spectrum_against_plain_svd(spark, sf001, con):
    x = _pooled_numpy(con)
    sd = x.std(axis=0)
    z = np.where(sd == 0, 0.0, (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd))
    s = np.linalg.svd(z - z.mean(axis=0), compute_uv=False)
    want = s**2 / (len(z) - 1)
    got = P.pca_spectrum(spark, sf001).orderBy("component").collect()
    assert [r.component for r in got] == list(range(1, 21))
    np.testing.assert_allclose([r.variance for r in got], want, rtol=1e-7, atol=1e-9)
    ratios = [r.ratio for r in got]
    assert all(a >= b - 1e-12 for a, b in zip(ratios, ratios[1:]))
    assert got[-1].cumulative == pytest.approx(1.0)
    k = P.choose_components(spark, sf001).first()
    cum = np.cumsum(want / want.sum())
    assert k.k == int(np.argmax(cum >= 0.95) + 1)


def test_choose_components_example(spark):
    spectrum = spark.createDataFrame(
        [(1, 0.6, 0.6, 0.6), (2, 0.3, 0.3, 0.9), (3, 0.06, 0.06, 0.96), (4, 0.04, 0.04, 1.0)], FR.SPECTRUM_SCHEMA
    )
    assert FR.choose_components(spectrum).first().k == 3


def test_track_scores_match_direct_pca():
    rng = np.random.default_rng(7)
    z = rng.normal(size=(20, 40))
    k = 5
    scores = FR.track_scores(z, k)
    zc = z - z.mean(axis=0)
    cov = zc.T @ zc
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, ::-1][:, :k]
    for i in range(k):
        j = np.argmax(np.abs(top[:, i]))
        if top[j, i] < 0:
            top[:, i] *= -1
    np.testing.assert_allclose(scores, zc @ top, atol=1e-9)


def test_pca_per_track_shapes_and_rejections(spark, sf001):
    k = 19
    got = P.pca_per_track(spark, sf001, k=k)
    rows = got.collect()
    assert all(len(r.scores) == k for r in rows)
    per_track = {}
    for r in rows:
        per_track.setdefault(r.track_id, set()).add(r.coef)
    assert all(v == set(range(20)) for v in per_track.values())
    frames = read_table(spark, sf001, "track_frames")
    short = {r.track_id for r in FR.too_short_tracks(frames, k).collect()}
    assert short and not (short & set(per_track))


def test_documents_from_frames_rebuild_with_new_k(spark, sf001, tmp_path):
    target = str(tmp_path / "docs")
    docs = P.frames_to_documents(spark, sf001, k=19, target=target)
    first = docs.collect()
    assert first and all(len(r.mfcc) == 20 and len(r.mfcc[0]) == 19 and r.k == 19 for r in first)
    for r in first:
        assert len(r.spectral_centroid) == 1 and len(r.spectral_centroid[0]) == len(r.zero_crossing_rate[0])
        vals = [v for v in r.spectral_centroid[0] if v is not None]
        assert min(vals) >= 0 and max(vals) <= 1
    rebuilt = P.frames_to_documents(spark, sf001, k=10, target=target).collect()
    assert rebuilt and all(r.k == 10 and len(r.mfcc[0]) == 10 for r in rebuilt)
    from tracklens.sources.versions import committed_versions, read_latest

    assert read_latest(spark, target + "_too_short").count() >= 0
    assert committed_versions(spark, target) == [0, 1]


def test_scalers_on_small_cases(spark):
    rows = [(1, i, [float(i + 1)] * 20, float(i + 1), 0.5) for i in range(3)]
    rows += [(2, i, [5.0] * 20, 5.0, 5.0) for i in range(3)]
    df = spark.createDataFrame(rows, "track_id long, frame_idx int, mfcc array<double>, centroid double, zcr double")
    z = {(r.track_id, r.frame_idx): r.z[0] for r in FR.standardize_per_track(df).collect()}
    assert z[(1, 0)] == pytest.approx(-1.224745, abs=1e-6)
    assert z[(1, 1)] == pytest.approx(0.0, abs=1e-12)
    assert z[(1, 2)] == pytest.approx(1.224745, abs=1e-6)
    assert all(z[(2, i)] == 0.0 for i in range(3))
    mm = {(r.track_id, r.frame_idx): r for r in FR.minmax_per_track(df).collect()}
    assert [mm[(1, i)].centroid_scaled for i in range(3)] == [0.0, 0.5, 1.0]
    assert all(mm[(2, i)].centroid_scaled == 0.0 for i in range(3))


def test_pool_frames_transposes_and_stacks(spark):
    from tracklens.operators import frames as FR

    a = spark.createDataFrame([(1, [[float(c * 10 + t) for t in range(3)] for c in range(20)])], "track_id long, mfcc array<array<double>>")
    b = spark.createDataFrame([(2, [[1.0, 2.0]] * 20), (3, []), (4, None)], "track_id long, mfcc array<array<double>>")
    rows = {(r.track_id, r.frame_idx): r.mfcc for r in FR.pool_frames(a, b).collect()}
    assert set(rows) == {(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)}
    assert rows[(1, 2)] == [float(c * 10 + 2) for c in range(20)]


def test_aggregated_pca_matches_direct_svd(spark, sf001):
    from tracklens.operators import frames as FR

    frames = read_table(spark, sf001, "track_frames")
    k = 6
    got = {}
    for r in FR.pca_per_track(frames, k).collect():
        got.setdefault(r.track_id, {})[r.coef] = r.scores
    z = {}
    for r in FR.standardize_per_track(frames).collect():
        z.setdefault(r.track_id, []).append((r.frame_idx, r.z))
    checked = 0
    for tid, rows in z.items():
        rows.sort()
        if len(rows) < k:
            assert tid not in got
            continue
        zmat = np.array([v for _, v in rows]).T
        want = FR.track_scores(zmat, k)
        have = np.array([got[tid][c] for c in range(20)])
        scale = max(1.0, np.abs(want).max())
        # Components with (near-)equal eigenvalues are not unique; compare the rest.
        s = np.linalg.svd(zmat - zmat.mean(axis=0), compute_uv=False)[: k + 1]
        distinct = [i for i in range(k) if (i == 0 or s[i - 1] - s[i] > 1e-6 * s[0]) and s[i] - s[i + 1] > 1e-6 * s[0]]
        np.testing.assert_allclose(have[:, distinct], want[:, distinct], atol=1e-7 * scale)
        checked += 1
    assert checked > 0
