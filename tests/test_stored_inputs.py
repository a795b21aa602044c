"""Results must not depend on how tables are stored, nor on what an earlier run left behind."""

import os

import numpy as np
from pyspark.sql import functions as F
from tracklens.operators import frames as FR
from tracklens.operators import neighbours as N
from tracklens.plans import neighbours, plays


def test_plays_from_a_folder_that_gains_files(spark, sf0001, tmp_path):
    events = spark.read.parquet(os.path.join(sf0001, "play_events.parquet"))
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    early = F.pmod(F.xxhash64("event_id"), F.lit(2)) == 0
    events.where(early).repartition(3).write.parquet(f"{root}/play_events.parquet")
    plays.read_plays(spark, root, state)
    events.where(~early).repartition(2).write.mode("append").parquet(f"{root}/play_events.parquet")
    got = plays.read_plays(spark, root, state)
    want = plays.read_plays(spark, sf0001)
    assert got.count() == want.count() > 0
    assert got.select("event_id", "track_id").exceptAll(want.select("event_id", "track_id")).isEmpty()


def test_index_is_rebuilt_for_new_vectors(spark, tmp_path):
    random = np.random.default_rng(0)
    frame = lambda: spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(random.normal(size=(300, 8)))], "item_id long, ivec array<double>"
    )
    first, second, path = frame(), frame(), str(tmp_path / "index")
    assert [neighbours.load_or_build(x, path, n_tables=4)[2] for x in (first, first, second, second)] == [False, True, False, True]


def test_constant_coefficients_do_not_reach_the_spectrum(spark):
    random = np.random.default_rng(1).normal(size=(500, 20))
    spectra = []
    for constant in (0.1, 3.0):
        random[:, 4] = constant
        rows = [(1, i, v.tolist(), 1.0, 0.1) for i, v in enumerate(random)]
        frames = spark.createDataFrame(rows, "track_id long, frame_idx int, mfcc array<double>, centroid double, zcr double")
        spectra.append([r.variance for r in FR.pca_spectrum(frames).orderBy("component").collect()])
    assert np.allclose(spectra[0], spectra[1], atol=1e-12) and spectra[0][-1] < 1e-12


def test_equal_vectors_rank_by_id():
    random = np.random.default_rng(2)
    distinct = random.normal(size=(40, 22)) * random.uniform(0.1, 9, size=(40, 1))
    vectors = distinct[random.integers(0, 40, 4000)]
    ids = random.permutation(4000)
    queries, items, distances = N.cell_top_k(ids[:200], vectors[:200], ids, vectors, 20)
    for query in np.unique(queries):
        own = queries == query
        assert list(zip(distances[own], items[own])) == sorted(zip(distances[own], items[own]))
