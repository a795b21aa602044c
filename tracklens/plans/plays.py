"""Jobs over the play stream (``play_events``), each run as a Structured Streaming
query over the events folder, returning the final state of its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators.documents import document_tags
from tracklens.plans.recommend import load_track_vectors
from tracklens.plans.sql import SIMILAR_TRACKS_CTE, TRACK_VECTORS_CTE, angular_sql
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import read_table, table_path
from tracklens.sources.versions import is_folder
from tracklens.streaming import plays as S

EVENTS_TABLE = "play_events"


def run_plays(
    spark: SparkSession,
    root: str,
    outputs,
    state_dir: str | None = None,
    glob: str | None = None,
    max_files: int | None = S.MAX_FILES_PER_TRIGGER,
    k: int = 5,
    events_dir: str | None = None,
    stream: DataFrame | None = None,
) -> S.PlayState:
    """Run the play stream into the named outputs; returns the state whose logs hold
    the results. Events stream from every file of ``events_dir`` (or those matching
    ``glob``); without it, from the play_events table of ``root``, be it one file or a folder of
    them that may still gain files. A ready-made ``stream`` of play events, such as
    ``read_play_topic`` gives, takes the place of all these. Track vectors
    come from the tables of ``root``."""
    if stream is None and events_dir is None and glob is None:
        table = table_path(root, EVENTS_TABLE)
        if is_folder(spark, table):
            events_dir = table
        else:
            glob = table.rsplit("/", 1)[1]
    prepare(spark)
    state = S.PlayState(spark, state_dir or work_dir(spark, "play_stream"))
    vectors = load_track_vectors(spark, root) if set(outputs) - {"plays", "counts"} else None
    job = S.PlayStreamJob(spark, state, vectors, outputs, k)
    if stream is None:
        stream = S.read_play_stream(spark, events_dir or root, glob, max_files)
    S.run_stream(stream, job)
    return state


def topic_to_suggestions(
    spark: SparkSession, root: str, messages: DataFrame, state_dir: str | None = None, publish=None, k: int = 5
) -> DataFrame:
    """One suggestion message per listener, kept current from raw play messages.

    ``messages`` is any stream with a ``value`` column of JSON text, such as a Kafka topic.
    Those that cannot be read are kept with their raw value in the state folder's
    ``unreadable``. ``publish(changes, batch_id)`` receives every changed message as ``key,
    value`` text, to be written to a topic. Track vectors and tags come from the tables of
    ``root``. Returns ``user_id, tracks, message``.
    """
    prepare(spark)
    state = S.PlayState(spark, state_dir or work_dir(spark, "play_messages"))
    vectors = load_track_vectors(spark, root)
    tags = vectors.select("track_id", "oid").join(document_tags(read_table(spark, root, "feature_docs")), "oid", "left")
    job = S.MessageStreamJob(spark, state, vectors, ("messages",), k, tags.drop("oid").checkpoint(), publish)
    S.run_stream(messages, job)
    return state.messages.read()


def read_plays(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Deduplicated plays with a track; events without one are quarantined."""
    return S.plays_view(run_plays(spark, root, ("plays",), state_dir))


PLAYS_CTE = """
plays AS (
    SELECT event_id, user_id, track_id, ts, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts NULLS FIRST,
                                     user_id NULLS FIRST, track_id NULLS FIRST) AS r
        FROM play_events WHERE track_id IS NOT NULL
    ) WHERE r = 1
)"""

READ_PLAYS_SQL = f"WITH {PLAYS_CTE} SELECT * FROM plays"


def user_track_play_counts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """How often each listener played each track, with first and last play time."""
    return run_plays(spark, root, ("counts",), state_dir).counts.read()


COUNTS_CTE = (
    PLAYS_CTE
    + """,
counts AS (
    SELECT user_id, track_id, count(DISTINCT event_id) AS plays, min(ts) AS first_ts, max(ts) AS last_ts
    FROM plays WHERE user_id IS NOT NULL GROUP BY user_id, track_id
)"""
)

USER_TRACK_PLAY_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"


def user_taste_profiles(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each listener's play-weighted mean of unit track vectors."""
    return run_plays(spark, root, ("profiles",), state_dir).profiles.read()


_UNIT = "list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector)))"
_SUMS = ", ".join(f"sum(c.plays * u.u[{d}]) / sum(c.plays)" for d in range(1, 23))

PROFILES_CTE = (
    COUNTS_CTE
    + ",\n"
    + TRACK_VECTORS_CTE
    + f""",
u AS (SELECT track_id, {_UNIT} AS u FROM tv WHERE list_dot_product(vector, vector) > 0),
profiles AS (
    SELECT c.user_id, count(*) AS n_tracks, CAST(sum(c.plays) AS BIGINT) AS n_plays, [{_SUMS}] AS profile
    FROM counts c JOIN u ON c.track_id = u.track_id GROUP BY c.user_id
)"""
)

USER_TASTE_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"


def recommend_from_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The five unplayed tracks nearest each listener's taste vector."""
    return S.history_view(run_plays(spark, root, ("history",), state_dir))


RECOMMEND_FROM_HISTORY_SQL = f"""
WITH {PROFILES_CTE},
cand AS (
    SELECT p.user_id, t.track_id, {angular_sql('p.profile', 't.vector')} AS distance
    FROM profiles p JOIN tv t ON true
    WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.user_id = p.user_id AND c.track_id = t.track_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, track_id) AS rank FROM cand
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, track_id, distance FROM ranked WHERE rank <= 5
"""


def recommend_on_play(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """For every play, the five tracks most similar to the one played."""
    return S.on_play_view(run_plays(spark, root, ("on_play",), state_dir))


RECOMMEND_ON_PLAY_SQL = f"""
WITH {PLAYS_CTE}, {SIMILAR_TRACKS_CTE}
SELECT p.event_id, p.user_id, p.track_id AS played_track_id, nb.rank, nb.track_id, nb.distance
FROM plays p JOIN nb ON p.track_id = nb.query_id
"""


def listener_history_window(
    spark: SparkSession, root: str, days: int = 30, end=None, state_dir: str | None = None
) -> DataFrame:
    """Plays per listener and track in the ``days`` before ``end`` (by default the latest
    play), by the time of play, so that late arrivals count where they belong."""
    plays = read_plays(spark, root, state_dir)
    end = F.lit(end).cast("timestamp") if end is not None else F.lit(plays.agg(F.max("ts")).first()[0]).cast("timestamp")
    age = F.unix_micros(end) - F.unix_micros("ts")
    recent = plays.where((age >= 0) & (age < days * 86_400_000_000) & F.col("user_id").isNotNull())
    return recent.groupBy("user_id", "track_id").agg(
        F.count("*").alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
