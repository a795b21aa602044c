import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklens.operators import model as M
from tracklens.plans import model as P


def _vectors(spark, x, ids=None):
    ids = ids or [f"{i:024x}" for i in range(len(x))]
    return spark.createDataFrame([(o, [float(v) for v in row]) for o, row in zip(ids, x)], "oid string, scaled array<double>")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    flat = M.init_params(1)
    x = rng.normal(size=(7, 22))
    _loss, g = M.loss_and_grad(flat, x)
    for i in rng.choice(M.N_PARAMS, 40, replace=False):
        e = np.zeros(M.N_PARAMS)
        e[i] = 1e-6
        num = (M.loss_and_grad(flat + e, x)[0] - M.loss_and_grad(flat - e, x)[0]) / 2e-6
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_long_form_round_trip(spark):
    flat = M.init_params(3)
    frame = M.weights_frame(spark, flat)
    assert frame.count() == M.N_PARAMS == 5782
    np.testing.assert_array_equal(M.weights_of(frame), flat)


def test_init_bounds():
    p = M.unpack(M.init_params(5))
    assert np.abs(p["w1"]).max() <= 1 / np.sqrt(22) and np.abs(p["w2"]).max() <= 1 / np.sqrt(128)


def _sequential(x, ids, lr, bs, epochs, seed, spark):
    """Plain single-machine Adam in the same seeded order, for comparison."""
    df = _vectors(spark, x, ids)
    flat = M.init_params(seed)
    m, v, t = np.zeros(M.N_PARAMS), np.zeros(M.N_PARAMS), 0
    pos = {o: i for i, o in enumerate(ids)}
    for epoch in range(epochs):
        keys = df.select("oid", F.xxhash64("oid", F.lit(seed), F.lit(epoch)).alias("k")).collect()
        order = [pos[r.oid] for r in sorted(keys, key=lambda r: (r.k, r.oid))]
        flat, m, v, t = M.adam_epoch(flat, m, v, t, x[order], lr, bs)
    return flat


def test_one_shard_is_sequential_adam_and_partitioning_does_not_matter(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 22))
    ids = [f"{i:024x}" for i in range(60)]
    want = _sequential(x, ids, 0.01, 10, 3, 7, spark)
    got = M.train_settings(_vectors(spark, x, ids), [(0.01, 10)], [7], epochs=3)[0]
    np.testing.assert_allclose(got, want, rtol=1e-12, atol=1e-12)
    again = M.train_settings(_vectors(spark, x, ids).repartition(5), [(0.01, 10)], [7], epochs=3)[0]
    np.testing.assert_array_equal(got, again)
    sharded = M.train_settings(_vectors(spark, x, ids), [(0.01, 10)], [7], epochs=3, rows_per_shard=16)[0]
    sharded2 = M.train_settings(_vectors(spark, x, ids).repartition(3), [(0.01, 10)], [7], epochs=3, rows_per_shard=16)[0]
    np.testing.assert_array_equal(sharded, sharded2)


def test_training_lowers_the_loss(spark):
    rng = np.random.default_rng(8)
    x = np.abs(rng.normal(size=(320, 22)))
    df = _vectors(spark, x)
    flat = M.train_settings(df, [(0.001, 10)], [0], epochs=10)[0]
    losses = M.reconstruction_losses(df, {0: M.init_params(0), 1: flat})
    assert losses[1][1] <= losses[0][1] / 4
    assert losses[1][1] <= 0.1 * np.mean(x**2)
    np.testing.assert_allclose(losses[1][1], np.mean((M.forward(M.unpack(flat), x) - x) ** 2), rtol=1e-10)


def test_embedding_independent_of_batching(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(40, 22))
    flat = M.init_params(2)
    a = {r.oid: r.embedding for r in M.embed(_vectors(spark, x), flat).collect()}
    b = {r.oid: r.embedding for r in M.embed(_vectors(spark, x).repartition(4).orderBy(F.rand(1)), flat).collect()}
    assert a == b
    want = M.forward(M.unpack(flat), x).astype(np.float32)
    for i in range(40):
        np.testing.assert_array_equal(np.array(a[f"{i:024x}"], dtype=np.float32), want[i])


def test_grid_choice_and_bar(spark, data_root):
    sf = f"{data_root}/sf0.1"
    rows = P.grid_search(spark, sf).collect()
    assert len(rows) == 9 and sum(r.chosen for r in rows) == 1
    chosen = next(r for r in rows if r.chosen)
    assert chosen.loss == min(r.loss for r in rows)
    x = np.array([r.scaled for r in P.scaled_vectors(spark, sf).collect()])
    assert len(x) >= 300
    assert chosen.loss <= 0.1 * np.mean(x**2)
    one = P.grid_search(spark, sf, grid=[(0.1, 50)]).collect()
    assert len(one) == 1 and one[0].chosen and (one[0].lr, one[0].batch_size) == (0.1, 50)


def test_reconstruction_loss_job(spark, sf001):
    vectors = P.scaled_vectors(spark, sf001)
    x = np.array([r.scaled for r in vectors.collect()])
    flat = M.init_params(0)
    row = P.reconstruction_loss(spark, sf001, weights=flat).first()
    assert row.n_vectors == len(x)
    assert row.loss == pytest.approx(np.mean((M.forward(M.unpack(flat), x) - x) ** 2), rel=1e-10)


def test_train_and_recommend(spark, sf001, tmp_path):
    out = str(tmp_path / "tr")
    got = P.train_and_recommend(spark, sf001, out=out, epochs=3)
    rows = got.collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r.query_oid, []).append(r)
    from tracklens.sources.versions import read_latest

    n = read_latest(spark, f"{out}/embeddings").count()
    assert len(by_q) == n
    for q, lst in by_q.items():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, min(5, n - 1) + 1))
        assert all(r.oid != q for r in lst)
        assert all(a.distance <= b.distance for a, b in zip(lst, lst[1:]))
    assert read_latest(spark, f"{out}/grid").count() == 9
    assert read_latest(spark, f"{out}/weights").count() == 5782


def test_both_averaging_paths_agree(spark, monkeypatch):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(80, 22))
    df = _vectors(spark, x)
    small = M.train_settings(df, [(0.01, 10), (0.001, 20)], [3, 4], epochs=2, rows_per_shard=20)
    monkeypatch.setattr(M, "MAX_COLLECTED_BYTES", 0)
    large = M.train_settings(df, [(0.01, 10), (0.001, 20)], [3, 4], epochs=2, rows_per_shard=20)
    for i in small:
        np.testing.assert_array_equal(small[i], large[i])
