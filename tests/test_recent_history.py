"""Run summaries and windows of listening history."""

import datetime

from tests.oracle import duck
from tracklens.plans import audio, plays


def test_run_summary_counts_each_file_once(spark, tmp_path):
    at = lambda s: datetime.datetime(2026, 2, 1, 0, 0, s, tzinfo=datetime.timezone.utc)
    rows = [
        (1, "a", "rejected", "empty", at(1)), (1, "a", "ok", None, at(5)), (1, "b", "rejected", None, at(2)),
        (1, "b", "rejected", "too_short", at(2)), (1, "c", "rejected", None, at(3)), (1, "c", "rejected", None, at(3)),
        (1, "d", "skipped", None, at(4)), (1, "d", "other", None, at(9)), (2, "a", "ok", None, at(2)),
    ]
    schema = "run_id long, path string, status string, reason string, logged_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/extraction_runs.parquet")
    one, two = audio.extraction_run_summary(spark, str(tmp_path)).orderBy("run_id").collect()
    assert (one.files, one.accepted, one.rejected, one.skipped) == (4, 1, 2, 1)
    assert [tuple(r) for r in one.reasons] == [("too_short", 1), (None, 1)]
    assert (one.ended_at - one.started_at).seconds == 4
    assert (two.files, two.accepted, two.reasons) == (1, 1, [])


def test_history_window(spark, sf0001):
    got = plays.listener_history_window(spark, sf0001, days=7)
    want = duck(sf0001).execute(f"""
        WITH {plays.PLAYS_CTE} SELECT user_id, track_id, count(*) FROM plays
        WHERE user_id IS NOT NULL AND ts > (SELECT max(ts) FROM plays) - INTERVAL 7 DAY GROUP BY ALL""").fetchall()
    assert sorted(tuple(r) for r in got.select("user_id", "track_id", "plays").collect()) == sorted(want)
    everything = plays.listener_history_window(spark, sf0001, days=4000)
    assert everything.exceptAll(plays.user_track_play_counts(spark, sf0001).select(everything.columns)).isEmpty()
