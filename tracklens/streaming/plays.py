"""The play stream: deduplicated plays, per-listener counts, taste profiles and the
recommendations they drive, kept current by one Structured Streaming query.

Events are read with an explicit schema by ``readStream``; every micro-batch goes
through ``foreachBatch``, which upserts into keyed logs (see ``keyed_log``):

* plays: one row per event_id with a track; the copy received first wins,
  whatever file or batch it arrives in; events without a track are quarantined.
* on-play neighbours: for each play, the neighbours of its track, which are searched
  when it is first played and kept.
* counts: plays per (listener, track), recomputed for the keys a batch touched.
* profiles and history suggestions: recomputed for the listeners a batch touched.
* messages: one per listener with suggestions, tags included; a newer one replaces it.

The logs deal their keys into parts, and a batch reads only the parts of the events,
tracks and listeners in it.

Counts do not depend on arrival order, so no watermark is needed and late events
are kept. The checkpoint makes the query resume after a stop; every write is keyed
by the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens import schemas
from tracklens.functions.metadata import is_json_object
from tracklens.functions.vectors import unit
from tracklens.operators import neighbours as N
from tracklens.sources.versions import write_once
from tracklens.streaming.keyed_log import KeyedLog

PLAY = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("track_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
QUARANTINE = T.StructType(PLAY.fields + [T.StructField("reason", T.StringType(), True)])
REC = T.ArrayType(
    T.StructType(
        [
            T.StructField("rank", T.IntegerType(), True),
            T.StructField("track_id", T.LongType(), True),
            T.StructField("distance", T.DoubleType(), True),
        ]
    )
)
ON_PLAY = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("played_track_id", T.LongType(), True),
        T.StructField("recs", REC, True),
    ]
)
NEIGHBOURS = T.StructType([T.StructField("track_id", T.LongType(), True), T.StructField("recs", REC, True)])
#: The plays of each listener, so that their counts need no look at other listeners' plays.
LISTENED = T.StructType([PLAY["user_id"], PLAY["event_id"], PLAY["track_id"], PLAY["ts"]])
COUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("track_id", T.LongType(), True),
        T.StructField("plays", T.LongType(), True),
        T.StructField("first_ts", T.TimestampType(), True),
        T.StructField("last_ts", T.TimestampType(), True),
    ]
)
PROFILES = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("n_tracks", T.LongType(), True),
        T.StructField("n_plays", T.LongType(), True),
        T.StructField("profile", T.ArrayType(T.DoubleType()), True),
    ]
)
SUGGESTIONS = T.StructType([T.StructField("user_id", T.LongType(), True), T.StructField("recs", REC, True)])

SUGGESTED = T.StructType(
    [T.StructField("rank", T.IntegerType(), True), T.StructField("track_id", T.LongType(), True)]
    + [T.StructField(tag, T.StringType(), True) for tag in ("title", "artist", "album", "genre")]
)
MESSAGES = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("tracks", T.ArrayType(SUGGESTED), True),
        T.StructField("message", T.StringType(), True),
    ]
)

ALL_OUTPUTS = ("plays", "on_play", "counts", "profiles", "history")


MAX_FILES_PER_TRIGGER = 1000


def read_play_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The play events under ``folder`` as a stream, with their declared schema.

    ``max_files`` bounds each micro-batch, so a large backlog is worked off in
    batches of bounded size rather than in one.
    """
    reader = spark.readStream.schema(schemas.PLAY_EVENTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_play_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Play events from a Kafka topic whose values are JSON objects with the play
    fields; needs Spark's Kafka connector on the classpath."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )
    return decode_messages(raw)


def parse_messages(messages: DataFrame) -> DataFrame:
    """``value`` as it came, the play event ``event`` it holds, and ``reason`` where it holds none:
    ``no_object`` for a value that is no JSON object, else ``no_event_id`` or ``no_ts``."""
    text = F.col("value").cast("string")
    reason = (
        F.when(~is_json_object(text), "no_object")
        .when(F.col("event.event_id").isNull(), "no_event_id")
        .when(F.col("event.ts").isNull(), "no_ts")
    )
    return messages.select("value", F.from_json(text, schemas.PLAY_EVENTS).alias("event")).withColumn("reason", reason)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Play events from messages whose ``value`` is a JSON object with the play fields;
    those without an event id or a time of play, or that are no JSON object, give no row."""
    return parse_messages(messages).where("reason is null").select("event.*")


def first_received(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at (then smallest ts,
    user and track, so the choice is reproducible)."""
    order = F.struct("received_at", "ts", "user_id", "track_id")
    return events.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "track_id", "ts", "received_at"), order).alias("_p")
    ).select("event_id", "_p.user_id", "_p.track_id", "_p.ts", "_p.received_at")


class PlayState:
    """The keyed logs of one stream, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        f = folder.rstrip("/")
        self.folder = f
        self.plays = KeyedLog(spark, f"{f}/plays", ["event_id"], PLAY)
        self.quarantine = KeyedLog(spark, f"{f}/quarantine", ["event_id", "received_at"], QUARANTINE)
        self.on_play = KeyedLog(spark, f"{f}/on_play", ["event_id"], ON_PLAY)
        self.listened = KeyedLog(spark, f"{f}/listened", ["user_id", "event_id"], LISTENED)
        self.counts = KeyedLog(spark, f"{f}/counts", ["user_id", "track_id"], COUNTS)
        self.profiles = KeyedLog(spark, f"{f}/profiles", ["user_id"], PROFILES)
        self.history = KeyedLog(spark, f"{f}/history", ["user_id"], SUGGESTIONS)
        self.messages = KeyedLog(spark, f"{f}/messages", ["user_id"], MESSAGES)
        self.unreadable = f"{f}/unreadable"
        self.checkpoint = f"{f}/checkpoint"

    def neighbours(self, vectors: DataFrame) -> KeyedLog:
        """The neighbours found so far among these vectors; other vectors have a table of their own."""
        # Rounded, because sums in another order change the last digits.
        rounded = F.transform("vector", lambda x: F.round(x, 6))
        rows = vectors.select(F.xxhash64("track_id", rounded).cast("decimal(38,0)").alias("h"))
        total = int(rows.agg(F.sum("h")).first()[0] or 0) % 2**64
        return KeyedLog(vectors.sparkSession, f"{self.folder}/neighbours_{total:016x}", ["track_id"], NEIGHBOURS)


def _recs_by(nb: DataFrame, key: str) -> DataFrame:
    return nb.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("rank", "track_id", "distance"))).alias("recs")
    )


def profiles_for(counts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Play-weighted mean of the unit vectors of each listener's tracks.

    Tracks without a vector or with an all-zero vector are left out.
    """
    v = vectors.select("track_id", unit("vector").alias("_u")).where(F.exists("_u", lambda x: x != 0))
    joined = counts.join(v, "track_id")
    dims = 22
    agg = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.sum("plays").alias("n_plays"),
        *[F.sum(F.col("plays") * F.col("_u")[d]).alias(f"_s{d}") for d in range(dims)],
    )
    return agg.select(
        "user_id",
        "n_tracks",
        "n_plays",
        F.array(*[F.col(f"_s{d}") / F.col("n_plays") for d in range(dims)]).alias("profile"),
    )


class PlayStreamJob:
    """Processes micro-batches of play events into the outputs named in ``outputs``.

    ``tags (track_id, title, artist, album, genre)`` are needed for the output ``messages``,
    whose changes also go to ``publish(messages, batch_id)``, if given, as ``key, value`` text
    columns; a null value withdraws a listener's message. A batch repeated after a stop may
    publish again.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: PlayState,
        vectors: DataFrame | None = None,
        outputs=ALL_OUTPUTS,
        k: int = 5,
        tags: DataFrame | None = None,
        publish: Callable[[DataFrame, int], None] | None = None,
    ):
        self.spark, self.state, self.k = spark, state, k
        self.vectors, self.outputs, self.tags, self.publish = vectors, set(outputs), tags, publish
        self.neighbours = state.neighbours(vectors) if "on_play" in self.outputs else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state
        batch = batch.select(*[f.name for f in PLAY.fields]).persist()
        try:
            no_track = batch.where(F.col("track_id").isNull()).withColumn("reason", F.lit("no_track"))
            st.quarantine.write(no_track.dropDuplicates(["event_id", "received_at"]), batch_id)
            incoming = first_received(batch.where(F.col("track_id").isNotNull()))
            current = st.plays.read(batch_id, incoming).persist()
            merged = first_received(current.unionByName(incoming)).alias("m")
            before = current.alias("c")
            same = None
            for f in PLAY.fields:
                cond = F.col(f"m.{f.name}").eqNullSafe(F.col(f"c.{f.name}"))
                same = cond if same is None else same & cond
            changed = merged.join(before, same, "left_anti").select(
                *[F.col(f"m.{f.name}").alias(f.name) for f in PLAY.fields]
            ).persist()
            st.plays.write(changed, batch_id)
            if "on_play" in self.outputs:
                self._on_play(changed, batch_id)
            if self.outputs & {"counts", "profiles", "history", "messages"}:
                replaced = current.join(changed.select("event_id"), "event_id", "left_semi").where("user_id is not null")
                self._counts(changed.where("user_id is not null"), replaced, batch_id)
            changed.unpersist()
            current.unpersist()
        finally:
            batch.unpersist()

    def _on_play(self, changed: DataFrame, batch_id: int) -> None:
        played = changed.select("track_id").distinct()
        known = self.neighbours.read(batch_id, played)
        found = N.exact_neighbours(self.vectors, self.k, played.join(known, "track_id", "left_anti"), id_col="track_id", vec_col="vector")
        found = found.select(F.col("query_id").alias("played"), "rank", F.col("item_id").alias("track_id"), "distance")
        self.neighbours.write(_recs_by(found, "played").withColumnRenamed("played", "track_id"), batch_id)
        recs = self.neighbours.read(batch_id + 1, played).withColumnRenamed("track_id", "played_track_id")
        rows = changed.select("event_id", "user_id", F.col("track_id").alias("played_track_id")).join(
            recs, "played_track_id"
        )
        gone = changed.select("event_id").join(rows.select("event_id"), "event_id", "left_anti")
        self.state.on_play.write(rows, batch_id, deleted=gone)

    def _counts(self, changed: DataFrame, replaced: DataFrame, batch_id: int) -> None:
        """Recount what a batch touched: ``changed`` plays, and what they ``replaced``."""
        touched = changed.select("user_id", "track_id").unionByName(replaced.select("user_id", "track_id")).distinct().persist()
        users = touched.select("user_id").distinct()
        moved = replaced.join(changed, ["user_id", "event_id"], "left_anti")
        self.state.listened.write(changed, batch_id, deleted=moved)
        fresh = (
            self.state.listened.read(batch_id + 1, users)
            .join(touched, ["user_id", "track_id"], "left_semi")
            .groupBy("user_id", "track_id")
            .agg(F.count("*").alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )
        gone = touched.join(fresh.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")
        self.state.counts.write(fresh, batch_id, deleted=gone)
        if self.outputs & {"profiles", "history", "messages"}:
            self._profiles(users, batch_id)
        if self.outputs & {"history", "messages"}:
            self._history(users, batch_id)
        if "messages" in self.outputs:
            self._messages(users, batch_id)
        touched.unpersist()

    def _profiles(self, users: DataFrame, batch_id: int) -> None:
        fresh = profiles_for(self.state.counts.read(batch_id + 1, users), self.vectors)
        gone = users.join(fresh.select("user_id"), "user_id", "left_anti")
        self.state.profiles.write(fresh, batch_id, deleted=gone)

    def _history(self, users: DataFrame, batch_id: int) -> None:
        profiles = self.state.profiles.read(batch_id + 1, users)
        played = self.state.counts.read(batch_id + 1, users).select(
            F.col("user_id").alias("query_id"), F.col("track_id").alias("item_id")
        )
        nb = N.exact_neighbours_of_vectors(
            profiles, self.vectors, self.k,
            target_id="user_id", target_vec="profile", item_id="track_id", item_vec="vector", exclude=played,
        )
        rows = _recs_by(nb.withColumnRenamed("query_id", "user_id").withColumnRenamed("item_id", "track_id"), "user_id")
        gone = users.join(rows.select("user_id"), "user_id", "left_anti")
        self.state.history.write(rows, batch_id, deleted=gone)


    def _messages(self, users: DataFrame, batch_id: int) -> None:
        suggested = self.state.history.read(batch_id + 1, users).select("user_id", F.explode("recs").alias("r"))
        tagged = suggested.select("user_id", "r.rank", "r.track_id").join(self.tags, "track_id", "left")
        rows = tagged.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(*SUGGESTED.fieldNames()))).alias("tracks"))
        message = F.to_json(F.struct("user_id", "tracks"), {"ignoreNullFields": "false"})
        rows = rows.withColumn("message", message)
        gone = users.join(rows.select("user_id"), "user_id", "left_anti")
        self.state.messages.write(rows, batch_id, deleted=gone)
        if self.publish:
            now = users.join(self.state.messages.read(batch_id + 1, users), "user_id", "left")
            self.publish(now.select(F.col("user_id").cast("string").alias("key"), F.col("message").alias("value")), batch_id)


class MessageStreamJob(PlayStreamJob):
    """The same for micro-batches of raw messages; unreadable ones are kept apart as they came."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            unreadable = parsed.where("reason is not null").select("value", "reason")
            write_once(unreadable, f"{self.state.unreadable}/batch={int(batch_id)}")
            super().process(parsed.where("reason is null").select("event.*"), batch_id)
        finally:
            parsed.unpersist()


def run_stream(stream: DataFrame, job: PlayStreamJob, available_now: bool = True):
    """Run the stream through ``job`` with a checkpoint; with ``available_now`` the
    query processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", job.state.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def plays_view(state: PlayState) -> DataFrame:
    return state.plays.read()


def on_play_view(state: PlayState) -> DataFrame:
    return state.on_play.read().select(
        "event_id", "user_id", "played_track_id", F.explode("recs").alias("r")
    ).select("event_id", "user_id", "played_track_id", "r.rank", "r.track_id", "r.distance")


def history_view(state: PlayState) -> DataFrame:
    return state.history.read().select("user_id", F.explode("recs").alias("r")).select(
        "user_id", "r.rank", "r.track_id", "r.distance"
    )
