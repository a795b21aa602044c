import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tracklens.plans import plays as P
from tracklens.streaming import plays as S


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def stream_state(spark, sf001, tmp_path_factory):
    """All outputs of one stream over the whole play table, in one state folder."""
    folder = str(tmp_path_factory.mktemp("plays_all"))
    return P.run_plays(spark, sf001, S.ALL_OUTPUTS, state_dir=folder)


def test_read_plays(stream_state, con):
    assert_same(S.plays_view(stream_state), con, P.READ_PLAYS_SQL)
    q = stream_state.quarantine.read()
    assert q.count() > 0 and {r.reason for r in q.select("reason").distinct().collect()} == {"no_track"}


def test_counts(stream_state, con):
    assert_same(stream_state.counts.read(), con, P.USER_TRACK_PLAY_COUNTS_SQL)


def test_profiles(stream_state, con):
    assert_same(stream_state.profiles.read(), con, P.USER_TASTE_PROFILES_SQL)


def test_history(stream_state, con):
    assert_same(S.history_view(stream_state), con, P.RECOMMEND_FROM_HISTORY_SQL)


def test_on_play(stream_state, con):
    assert_same(S.on_play_view(stream_state), con, P.RECOMMEND_ON_PLAY_SQL)


def test_split_out_of_order_with_restart_equals_batch(spark, sf001, con, tmp_path):
    src = tmp_path / "events"
    src.mkdir()
    c = duckdb.connect()
    path = os.path.join(sf001, "play_events.parquet")

    def part(i, name):
        # Copies of one event land in different files, so redeliveries cross batches.
        c.execute(
            f"COPY (SELECT * FROM read_parquet('{path}') WHERE hash(event_id, received_at) % 3 = {i}) "
            f"TO '{src}/{name}.parquet' (FORMAT parquet)"
        )

    part(2, "a")
    part(0, "b")
    state = str(tmp_path / "state")
    first_run = P.run_plays(
        spark, sf001, S.ALL_OUTPUTS, state_dir=state, max_files=1, events_dir=str(src)
    )
    assert first_run.plays.read().count() > 0
    part(1, "c")
    # The restart resumes from the checkpoint and reads only the new file.
    final = P.run_plays(
        spark, sf001, S.ALL_OUTPUTS, state_dir=state, max_files=1, events_dir=str(src)
    )
    assert_same(S.plays_view(final), con, P.READ_PLAYS_SQL)
    assert_same(final.counts.read(), con, P.USER_TRACK_PLAY_COUNTS_SQL)
    assert_same(final.profiles.read(), con, P.USER_TASTE_PROFILES_SQL)
    assert_same(S.history_view(final), con, P.RECOMMEND_FROM_HISTORY_SQL)
    assert_same(S.on_play_view(final), con, P.RECOMMEND_ON_PLAY_SQL)


def test_messages_as_a_ready_made_stream_equal_the_table(spark, sf0001, tmp_path):
    events = spark.read.parquet(os.path.join(sf0001, "play_events.parquet"))
    iso = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    messages = events.select(F.to_json(F.struct("*"), iso).cast("binary").alias("value"))
    # Made-up unreadable messages.
    broken = spark.createDataFrame([(b"no json",), (b"[1]",), (b'{"event_id": 5}',), (None,)], "value binary")
    messages.unionByName(broken).write.parquet(str(tmp_path / "topic"))
    stream = S.decode_messages(spark.readStream.schema("value binary").parquet(str(tmp_path / "topic")))
    state = P.run_plays(spark, sf0001, ("plays",), state_dir=str(tmp_path / "state"), stream=stream)
    assert_same(S.plays_view(state), duck(sf0001), P.READ_PLAYS_SQL)


def test_keyed_log_snapshots_keep_reads_exact(spark, tmp_path):
    from pyspark.sql import types as T

    from tracklens.streaming.keyed_log import KeyedLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = KeyedLog(spark, str(tmp_path / "log"), ["k"], schema, snapshot_every=3)
    want = {}
    states = []
    for b in range(10):
        rows = [(k, b * 100 + k) for k in range(b, b + 4)]
        gone = [(b - 1,)] if b % 4 == 0 and b > 0 else []
        for k, v in rows:
            want[k] = v
        for (k,) in gone:
            want.pop(k, None)
        states.append(dict(want))
        log.write(
            spark.createDataFrame(rows, schema), b,
            deleted=spark.createDataFrame(gone, "k long") if gone else None,
        )
        got = {r.k: r.v for r in log.read().collect()}
        assert got == want
    assert log._snapshot_ids() == [3, 6, 9]
    # Reading before a batch ignores it and every later snapshot.
    for b in range(10):
        assert {r.k: r.v for r in log.read(before=b + 1).collect()} == states[b]


def test_a_batch_reads_only_the_parts_of_its_keys(spark, tmp_path):
    from pyspark.sql import types as T

    from tracklens.streaming.keyed_log import KeyedLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = KeyedLog(spark, str(tmp_path / "log"), ["k"], schema, snapshot_every=2, parts=8)
    log.write(spark.range(1000).selectExpr("id as k", "id as v"), 1)
    log.write(spark.createDataFrame([(5, 50)], schema), 2)
    log.write(spark.createDataFrame([(7, 70)], schema), 3)
    log.write(spark.createDataFrame([(7, 71)], schema), 4)  # stores one part anew, and leaves seven where they are
    one = spark.createDataFrame([(7,)], "k long")
    read = log.read(5, one)
    assert [tuple(r) for r in read.collect()] == [(7, 71)]
    parts = {f.split("/part=")[1].split("/")[0] for f in read.inputFiles() if "/part=" in f}
    assert len(parts) == 1 == len([f for f in read.inputFiles() if "_snapshot" in f])
    everything = {r.k: r.v for r in log.read().collect()}
    assert everything == {**{i: i for i in range(1000)}, 5: 50, 7: 71}


def test_messages_are_published_replaced_and_set_aside(spark, sf0001, tmp_path):
    """A stream of made-up messages with a stop in between."""
    tracks = [r.track_id for r in P.load_track_vectors(spark, sf0001).orderBy("track_id").limit(3).collect()]
    play = '{{"event_id": {}, "user_id": 9007199254740993, "track_id": {}, "ts": "2026-03-0{}T10:00:00.000001Z", "received_at": null}}'
    topic, published = tmp_path / "topic", []

    def send(values):
        spark.createDataFrame([(v,) for v in values], "value binary").coalesce(1).write.mode("append").parquet(str(topic))

    def run():
        return P.topic_to_suggestions(
            spark, sf0001, spark.readStream.schema("value binary").parquet(str(topic)), state_dir=str(tmp_path / "state"),
            publish=lambda changes, batch_id: published.append([tuple(r) for r in changes.collect()]),
        ).collect()

    broken = [b"no json", b"[1]", b'{"event_id": 5}', b'{"ts": "2026-03-01T00:00:00Z"}', None, b"\xff\xfe"]
    send([play.format(1, tracks[0], 1).encode(), *broken])
    (first,) = run()
    send([play.format(2, tracks[1], 2).encode(), play.format(1, tracks[0], 1).encode()])
    (second,) = run()
    assert first.user_id == second.user_id == 9007199254740993
    assert first.message != second.message and tracks[1] not in {t.track_id for t in second.tracks}
    assert published == [[("9007199254740993", first.message)], [("9007199254740993", second.message)]]
    aside = spark.read.parquet(str(tmp_path / "state" / "unreadable"))
    assert sorted((r.value and bytes(r.value), r.reason) for r in aside.collect() if r.value) == sorted(
        zip([b for b in broken if b], ["no_object", "no_object", "no_ts", "no_event_id", "no_object"])
    )
    assert aside.where("value is null").count() == 1
