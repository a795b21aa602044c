"""Properties that hold whatever the input's partitioning or order."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklens.operators import catalog as C
from tracklens.operators import documents as D
from tracklens.operators import neighbours as N
from tracklens.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_track_vectors_and_neighbours_ignore_partitioning(spark, sf001, parts):
    docs = read_table(spark, sf001, "feature_docs")
    catalog = read_table(spark, sf001, "track_catalog")
    base = D.track_vectors(docs, catalog)
    shuffled = D.track_vectors(docs.repartition(parts), catalog.repartition(parts).orderBy(F.rand(parts)))
    assert _rows(base, ["track_id", "oid"]) == _rows(shuffled, ["track_id", "oid"])
    a = N.exact_neighbours(base, 5, None, id_col="track_id", vec_col="vector")
    b = N.exact_neighbours(shuffled.repartition(parts), 5, None, id_col="track_id", vec_col="vector")
    ra, rb = _rows(a, ["query_id", "rank", "item_id"]), _rows(b, ["query_id", "rank", "item_id"])
    assert ra == rb
    assert all(q != i for q, _r, i in ra)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.sampled_from([None, "", "A", "a", "A ", "Ä"])),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 6),
)
def test_artist_positions_are_dense_and_in_feed_order(spark, rows, parts):
    # Made-up feed rows for the test.
    cat = spark.createDataFrame(
        [(t, a, f"t{t}", "al", "g", "1", f"000/{t}.mp3") for t, a in rows],
        "track_id long, artist string, title string, album string, genre string, duration string, file string",
    ).repartition(parts)
    got = {}
    for r in C.group_by_artist(cat).collect():
        got.setdefault(r.artist_group, []).append((r.position, r.track_id))
    want = {}
    for t, a in rows:
        want.setdefault("Unknown Artist" if not a else a, []).append(t)
    assert set(got) == set(want)
    for g, items in got.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [t for _, t in items] == sorted(want[g])


def test_rank_candidates_breaks_ties_by_id(spark):
    rng = np.random.default_rng(0)
    rows = [(1, int(i), float(d)) for i, d in zip(rng.permutation(20), [0.5] * 10 + [0.25] * 10)]
    got = N.rank_candidates(spark.createDataFrame(rows, "query_id long, item_id long, distance double"), 5).collect()
    picked = sorted((r["rank"], r.item_id, r.distance) for r in got)
    want = sorted((i, d) for _q, i, d in rows if d == 0.25)[:5]
    assert [(i, d) for _r, i, d in picked] == want
