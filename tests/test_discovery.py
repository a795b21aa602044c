import pytest

from tests.oracle import assert_same, duck
from tracklens.plans import discovery as P


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [(P.similar_artists, P.SIMILAR_ARTISTS_SQL), (P.top_played_tracks, P.TOP_PLAYED_TRACKS_SQL)],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_index_quality_report_is_monotone(spark, sf001):
    rows = P.index_quality_report(spark, sf001, max_bits=6).orderBy("n_bits").collect()
    assert [r.n_bits for r in rows] == list(range(1, 7))
    shares = [r.pair_share for r in rows]
    recalls = [r.recall for r in rows]
    assert all(a >= b for a, b in zip(shares, shares[1:]))
    assert all(a >= b - 1e-12 for a, b in zip(recalls, recalls[1:]))
    assert 0 < shares[-1] <= shares[0] <= 1
