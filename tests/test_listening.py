import datetime

import pytest

from tests.oracle import assert_same, duck
from tracklens.plans import library, listening

JOBS = [
    (listening.next_played_tracks, listening.NEXT_PLAYED_TRACKS_SQL),
    (listening.evaluate_suggestions, listening.EVALUATE_SUGGESTIONS_SQL),
    (library.reconcile_library, library.RECONCILE_LIBRARY_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda v: getattr(v, "__name__", "sql"))
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_next_track_is_found_across_hours_and_repeats(spark):
    start = datetime.datetime(2026, 3, 1, 10, 59)
    order = [1, 1, 2, 1, 3]
    rows = [(7, t, start + datetime.timedelta(minutes=45 * i), i) for i, t in enumerate(order)]
    plays = spark.createDataFrame(rows, "user_id long, track_id long, ts timestamp, event_id long")
    got = sorted((r.track_id, r.next_track_id) for r in listening.following_tracks(plays).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_popular_tracks_skip_those_already_played(spark):
    tracks = spark.createDataFrame([(t,) for t in range(1, 9)], "track_id long")
    # Track t has 9 - t listeners, so popularity follows the ids; listener 1 played every track but the last.
    counts = spark.createDataFrame([(u, t, 1) for u in range(1, 9) for t in range(1, 9 - u + 1) if (u, t) != (1, 8)],
                                   "user_id long, track_id long, plays long")
    listeners = spark.createDataFrame([(1,), (6,), (99,)], "user_id long")
    got = {}
    for r in listening.popular_unplayed(tracks, counts, listeners, k=3).collect():
        got.setdefault(r.user_id, set()).add(r.track_id)
    assert got == {1: {8}, 6: {4, 5, 6}, 99: {1, 2, 3}}


def test_tags_compare_without_case_space_and_composition(spark):
    df = spark.createDataFrame([("Café ",), ("CAF\u00c9",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(library.comparable("v")).collect()] == ["caf\u00e9", "caf\u00e9", "", ""]
