import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tracklens.operators import index as IX
from tracklens.operators import neighbours as N
from tracklens.plans import neighbours as P
from tracklens.plans import recommend as R


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _items(spark, vecs, ids=None):
    ids = list(range(len(vecs))) if ids is None else ids
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)], "id long, vec array<double>")


def _brute(vecs, ids, k):
    out = {}
    for qi, q in zip(ids, vecs):
        rows = []
        for xi, x in zip(ids, vecs):
            if xi == qi:
                continue
            nq, nx = np.linalg.norm(q), np.linalg.norm(x)
            cos = 0.0 if nq == 0 or nx == 0 else float(np.dot(q, x) / (nq * nx))
            rows.append((np.sqrt(max(0.0, 2 - 2 * cos)), xi))
        rows.sort()
        out[qi] = [(xi, d) for d, xi in rows[:k]]
    return out


def _as_lists(df, item_col="item_id"):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r[item_col], r.distance))
    return got


def test_angles_and_duplicates(spark):
    items = _items(spark, [[1, 0], [2, 0], [0, 1], [-1, 0], [2, 0]], ids=[1, 2, 3, 4, 5])
    got = _as_lists(N.exact_neighbours(items, 5, [1, 2, 5], id_col="id", vec_col="vec"))
    assert [i for i, _ in got[1]] == [2, 5, 3, 4]
    assert [round(d, 9) for _, d in got[1]] == [0.0, 0.0, round(np.sqrt(2), 9), 2.0]
    assert [i for i, _ in got[2]][:2] == [1, 5] and [i for i, _ in got[5]][:2] == [1, 2]
    for q, lst in got.items():
        assert q not in [i for i, _ in lst]


def test_zero_vector_has_cosine_zero(spark):
    items = _items(spark, [[0, 0], [1, 0], [0, 1]])
    got = _as_lists(N.exact_neighbours(items, 2, None, id_col="id", vec_col="vec"))
    assert all(abs(d - np.sqrt(2)) < 1e-12 for _, d in got[0])


@pytest.mark.parametrize("max_broadcast", [0, 100000])
def test_both_exact_strategies_match_brute_force(spark, max_broadcast):
    rng = np.random.default_rng(11)
    vecs = rng.normal(size=(300, 8))
    vecs[7] = vecs[3]
    items = _items(spark, vecs)
    got = _as_lists(
        N.exact_neighbours(items, 5, None, id_col="id", vec_col="vec", max_broadcast_queries=max_broadcast, block_rows=64)
    )
    want = _brute(vecs, list(range(300)), 5)
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        # sqrt(2 - 2 cos) turns a 1e-16 error in cos into about 1e-8 near distance 0.
        np.testing.assert_allclose([d for _, d in got[q]], [d for _, d in want[q]], atol=1e-7)


def test_index_finds_clusters_and_splits_hot_buckets(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16)) * 10
    vecs = np.concatenate([c + rng.normal(scale=0.05, size=(60, 16)) for c in centres])
    items = _items(spark, vecs).select(F.col("id").alias("item_id"), F.col("vec").alias("ivec"))
    index = IX.build_index(items, 8, 3, 1, 16)
    rows = index.collect()
    assert len(rows) == 8 * len(vecs)
    approx = IX.indexed_neighbours(items, index, 5, cell_rows=16)
    want = _brute(vecs, list(range(len(vecs))), 5)
    got = _as_lists(approx)
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want])
    assert recall >= 0.9
    for q, lst in got.items():
        ds = [d for _, d in lst]
        assert ds == sorted(ds) and q not in [i for i, _ in lst] and len(lst) == 5


def test_equal_vectors_share_buckets(spark):
    vecs = np.random.default_rng(0).normal(size=(50, 4))
    vecs[10] = vecs[20]
    items = _items(spark, vecs).select(F.col("id").alias("item_id"), F.col("vec").alias("ivec")).repartition(7)
    idx = {(r.table_no, r.item_id): r.bucket for r in IX.build_index(items, 5, 6, 3, 4).collect()}
    assert all(idx[(t, 10)] == idx[(t, 20)] for t in range(5))


def test_similar_embeddings_exact_matches_sql(spark, sf001, con):
    assert_same(P.similar_embeddings_exact(spark, sf001), con, P.SIMILAR_EMBEDDINGS_EXACT_SQL)


def _recall(approx, exact, id_col):
    a = _as_lists(approx, id_col)
    e = _as_lists(exact, id_col)
    return np.mean([len({i for i, _ in a.get(q, [])} & {i for i, _ in e[q]}) / 5 for q in e])


def test_indexed_embeddings_recall_and_reuse(spark, sf001, tmp_path):
    path = str(tmp_path / "emb_index")
    approx = P.similar_embeddings_indexed(spark, sf001, index_path=path)
    exact = P.similar_embeddings_exact(spark, sf001)
    assert _recall(approx, exact, "vec_id") >= 0.9
    counts = approx.groupBy("query_id").count().collect()
    assert all(r["count"] == 5 for r in counts)
    params = P.index_report(spark, path)
    assert params["n_tables"] == 20 and params["recall"] >= 0.9
    before = sorted(tuple(r) for r in IX.load_index(spark, path).collect())
    items = P._embedding_items(spark, sf001)
    _index, _p, reused = P.load_or_build(items, path)
    assert reused
    _index, _p, reused = P.load_or_build(items, path, n_tables=10)
    assert not reused and P.index_report(spark, path)["n_tables"] == 10
    assert sorted(tuple(r) for r in IX.load_index(spark, path).collect()) != before


def test_indexed_tracks_recall(spark, sf001, tmp_path):
    approx = P.similar_tracks_indexed(spark, sf001, index_path=str(tmp_path / "ti"), out=str(tmp_path / "nb"))
    exact = R.similar_tracks_exact(spark, sf001)
    assert _recall(approx, exact, "track_id") >= 0.9
    pairs = approx.join(exact.select("query_id", "track_id", F.col("distance").alias("d2")), ["query_id", "track_id"])
    assert pairs.where(F.abs(F.col("distance") - F.col("d2")) > 1e-7).count() == 0
    from tracklens.sources.versions import read_latest

    report = read_latest(spark, str(tmp_path / "nb") + "_report").first()
    assert report.n_tables == 20 and report.recall_at_k >= 0.9
    built = P.build_track_index(spark, sf001, path=str(tmp_path / "ti2"))
    n = R.load_track_vectors(spark, sf001).count()
    assert built.count() == 20 * n


@pytest.mark.parametrize("max_broadcast", [0, 100000])
def test_target_search_with_exclusions(spark, max_broadcast):
    rng = np.random.default_rng(21)
    items = rng.normal(size=(200, 6))
    targets = rng.normal(size=(12, 6))
    excluded = {0: set(range(0, 150)), 3: {5, 6}}
    it = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(items)], "track_id long, vector array<double>")
    tg = spark.createDataFrame([(u, [float(v) for v in row]) for u, row in enumerate(targets)], "user_id long, profile array<double>")
    ex = spark.createDataFrame([(u, i) for u, s in excluded.items() for i in s], "query_id long, item_id long")
    got = N.exact_neighbours_of_vectors(
        tg, it, 5, target_id="user_id", target_vec="profile", item_id="track_id", item_vec="vector",
        exclude=ex, block_rows=32, max_broadcast_queries=max_broadcast,
    )
    lists = _as_lists(got)
    for u, t in enumerate(targets):
        rows = []
        for i, x in enumerate(items):
            if i in excluded.get(u, set()):
                continue
            cos = float(np.dot(t, x) / (np.linalg.norm(t) * np.linalg.norm(x)))
            rows.append((np.sqrt(max(0.0, 2 - 2 * cos)), i))
        rows.sort()
        assert [i for i, _ in lists[u]] == [i for _, i in rows[:5]]


def test_probing_keeps_buckets_small_as_items_grow(spark):
    """Random vectors near each other in groups: the share of pairs scored falls, the recall stays."""
    shares = []
    for n in (512, 8000):
        rng = np.random.default_rng(4)
        vectors = np.repeat(rng.standard_normal((n // 8, 12)), 8, axis=0) + 0.3 * rng.standard_normal((n, 12))
        items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "item_id long, ivec array<double>")
        bits, probes, recall = P.choose_layout(items, 6, 1, 12, 5, 0.95)
        shares.append(probes / 2**bits)
        assert recall >= 0.95
    assert shares[1] < shares[0] / 3
    params = {"n_tables": 6, "n_bits": 9, "seed": 1, "dim": 12, "probes": 8}
    index = IX.build_index(items, 6, 9, 1, 12).checkpoint()
    queries = spark.range(0, 8000, 40).withColumnRenamed("id", "query_id")
    exact = N.exact_neighbours(items, 5, queries, id_col="item_id", vec_col="ivec").checkpoint()
    own = IX.recall_at_k(IX.indexed_neighbours(items, index, 5, queries), exact)
    probed = IX.recall_at_k(IX.indexed_neighbours(items, index, 5, queries, cell_rows=16, params=params), exact)
    assert probed > 0.9 and probed > own


@pytest.fixture
def many_partitions(spark):
    """Shuffles that keep all their partitions, as those of large tables do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blocks_meet_in_every_partition(spark, many_partitions):
    vectors = np.random.default_rng(3).normal(size=(200, 6))
    items = _items(spark, vectors)
    found = N.exact_neighbours(items, 5, id_col="id", vec_col="vec", max_broadcast_queries=0, block_rows=40)
    want = _brute(vectors, range(200), 5)
    assert {q: [i for i, _ in rows] for q, rows in _as_lists(found).items()} == {q: [i for i, _ in rows] for q, rows in want.items()}


def test_targets_meet_every_block_of_items(spark, many_partitions):
    vectors = np.random.default_rng(3).normal(size=(200, 6))
    items = _items(spark, vectors)
    found = N.exact_neighbours_of_vectors(
        items, items, 5, target_id="id", target_vec="vec", item_id="id", item_vec="vec",
        exclude=items.select(F.col("id").alias("query_id"), F.col("id").alias("item_id")), block_rows=40, max_broadcast_queries=0,
    )
    want = _brute(vectors, range(200), 5)
    assert {q: [i for i, _ in rows] for q, rows in _as_lists(found).items()} == {q: [i for i, _ in rows] for q, rows in want.items()}


def test_a_block_of_targets_is_scored_in_bounded_memory():
    rng = np.random.default_rng(8)
    ids, vectors = np.arange(4096), rng.normal(size=(4096, 22))
    left_out = pa.array([[i, i + 1] for i in range(4096)], pa.list_(pa.int64()))
    targets = pa.table({"query_id": ids, "qvec": pa.array(list(vectors)), "left_out": left_out})
    tracemalloc.start()
    parts = list(N._target_top_k(targets, ids, vectors, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64e6  # all distances of the block would take 134 MB
    queries, items, _distances = (np.concatenate(column) for column in zip(*parts))
    assert len(queries) == 5 * 4096 and not np.isin(items - queries, [0, 1]).any()


def test_vectors_are_sent_around_few_times_and_as_they_came(spark):
    """Each vector is sent once for every block of the other side."""
    assert N._block_count(600_000, 64, None) < 20
    assert N._block_count(600_000, 768, None) * N.BLOCK_VALUES >= 600_000 * 768
    rows = spark.createDataFrame([(1, [0.5, 2.0])], "id long, vec array<float>")
    assert rows.select(N.vectors(rows, "vec").alias("vec")).schema["vec"].dataType.simpleString() == "array<float>"


def test_probed_buckets_report_only_what_is_nearer(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 8))
    items = _items(spark, vectors).withColumnsRenamed({"id": "item_id", "vec": "ivec"})
    params = {"n_tables": 4, "n_bits": 4, "seed": 1, "dim": 8, "probes": 8}
    index = IX.build_index(items, 4, 4, 1, 8).checkpoint()
    bounds = spark.createDataFrame([(i, float(b[4][1]) + 1e-9) for i, b in _brute(vectors, range(600), 5).items()], "query_id long, bound double")
    reported = IX._cells(index, items, None, None, 5, params, bounds).dropDuplicates(["query_id", "item_id"])
    assert 0 < reported.count() <= 5 * 600
    # Planes without a bucket left out: the search is exact.
    found = IX.indexed_neighbours(items, index, 5, params=params | {"probes": 16})
    want = _brute(vectors, range(600), 5)
    assert {q: [i for i, _ in rows] for q, rows in _as_lists(found).items()} == {q: [i for i, _ in rows] for q, rows in want.items()}
