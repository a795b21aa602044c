"""Jobs that learn from the order of plays: what follows a track, and how well suggestions foresee it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.operators import neighbours as N
from tracklens.operators.numbering import number_rows
from tracklens.plans.plays import PLAYS_CTE
from tracklens.plans.recommend import load_track_vectors
from tracklens.plans.sql import TRACK_VECTORS_CTE, angular_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table
from tracklens.streaming.plays import first_received, profiles_for


def _listener_plays(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated plays that name both a track and a listener."""
    events = read_table(spark, root, "play_events").where(F.col("track_id").isNotNull())
    return first_received(events).where(F.col("user_id").isNotNull())


def following_tracks(plays: DataFrame) -> DataFrame:
    """(track_id, next_track_id) for every play that its listener followed with another.

    Plays are ordered within each listener's hours, and the hours are then chained by their
    first and last plays, so a listener with very many plays is spread over many tasks.
    """
    hours = plays.select("user_id", "track_id", "ts", "event_id", F.date_trunc("hour", "ts").alias("hour"))
    order = F.struct("ts", "event_id")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts", "event_id")
    within = hours.select("track_id", F.lead("track_id").over(in_hour).alias("next_track_id"))
    ends = hours.groupBy("user_id", "hour").agg(
        F.min_by("track_id", order).alias("first"), F.max_by("track_id", order).alias("track_id")
    )
    across = ends.select(
        "track_id", F.lead("first").over(Window.partitionBy("user_id").orderBy("hour")).alias("next_track_id")
    )
    return within.unionByName(across).where(F.col("next_track_id").isNotNull())


def next_played_tracks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k tracks most often played right after each track; a repeat of the same track is not counted."""
    pairs = following_tracks(_listener_plays(spark, root)).where("track_id != next_track_id")
    times = pairs.groupBy("track_id", "next_track_id").agg(F.count(F.lit(1)).alias("times"))
    best = Window.partitionBy("track_id").orderBy(F.desc("times"), "next_track_id")
    ranked = times.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("track_id", "rank", "next_track_id", "times")


NEXT_PLAYED_TRACKS_SQL = f"""
WITH {PLAYS_CTE},
f AS (
    SELECT track_id, lead(track_id) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_track_id
    FROM plays WHERE user_id IS NOT NULL
),
t AS (SELECT track_id, next_track_id, count(*) AS times FROM f WHERE track_id <> next_track_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_track_id) AS rank FROM t)
SELECT track_id, CAST(rank AS INTEGER) AS rank, next_track_id, times FROM r WHERE rank <= 5
"""


def popular_unplayed(tracks: DataFrame, counts: DataFrame, listeners: DataFrame, k: int = 5) -> DataFrame:
    """(user_id, track_id): the k tracks with most listeners that each of ``listeners`` has not played.

    Tracks are numbered by popularity. If a listener's i-th most popular played track has number r,
    r - i unplayed tracks come before it; so the j-th unplayed track has number j plus the count
    of played tracks with r - i < j. No listener is paired with tracks beyond the result.
    """
    heard = counts.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    heard = tracks.select("track_id").join(heard, "track_id", "left").na.fill(0, ["listeners"])
    order = [F.desc("listeners"), F.asc("track_id")]
    numbered = number_rows(heard, order).select("track_id", (F.col("position") + 1).alias("number")).checkpoint()
    by_number = Window.partitionBy("user_id").orderBy("number")
    played = counts.join(listeners.select("user_id"), "user_id", "left_semi").join(numbered, "track_id")
    skipped = played.select("user_id", (F.col("number") - F.row_number().over(by_number)).alias("unplayed_before"))
    skipped = skipped.where(F.col("unplayed_before") < k).groupBy("user_id").agg(
        *[F.count_if(F.col("unplayed_before") < j).alias(f"_{j}") for j in range(1, k + 1)]
    )
    numbers = F.array(*[F.coalesce(F.col(f"_{j}"), F.lit(0)) + j for j in range(1, k + 1)])
    wanted = listeners.select("user_id").join(skipped, "user_id", "left").select("user_id", F.explode(numbers).alias("number"))
    return wanted.join(numbered, "number").select("user_id", "track_id")


def evaluate_suggestions(spark: SparkSession, root: str, cutoff=None, k: int = 5) -> DataFrame:
    """Precision and recall of suggestions made from the plays before ``cutoff`` (by default
    seven days before the latest play), judged by the new tracks listeners played from then on."""
    prepare(spark)
    plays = _listener_plays(spark, root).select("user_id", "track_id", "ts").checkpoint()
    if cutoff is None:
        latest = plays.agg(F.max("ts").alias("ts"))
        cutoff = latest.select((F.col("ts") - F.expr("INTERVAL 168 HOURS")).alias("ts")).first()[0]
    at = F.lit(cutoff).cast("timestamp")
    vectors = load_track_vectors(spark, root)
    counts = plays.where(F.col("ts") < at).groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    target = (
        plays.where(F.col("ts") >= at)
        .select("user_id", "track_id")
        .distinct()
        .join(vectors.select("track_id"), "track_id", "left_semi")
        .join(counts, ["user_id", "track_id"], "left_anti")
        .checkpoint()
    )
    profiles = profiles_for(counts.join(target, "user_id", "left_semi"), vectors).checkpoint()
    judged = target.join(profiles, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("wanted"))
    played = counts.join(profiles, "user_id", "left_semi").select(
        F.col("user_id").alias("query_id"), F.col("track_id").alias("item_id")
    )
    nearest = N.exact_neighbours_of_vectors(
        profiles, vectors, k,
        target_id="user_id", target_vec="profile", item_id="track_id", item_vec="vector", exclude=played,
    ).select(F.col("query_id").alias("user_id"), F.col("item_id").alias("track_id"))
    suggested = nearest.withColumn("method", F.lit("history")).unionByName(
        popular_unplayed(vectors, counts, profiles, k).withColumn("method", F.lit("popular"))
    )
    found = suggested.join(target.withColumn("hit", F.lit(1)), ["user_id", "track_id"], "left")
    found = found.groupBy("user_id", "method").agg(F.count(F.lit(1)).alias("suggested"), F.count("hit").alias("hits"))
    methods = spark.createDataFrame([("history",), ("popular",)], "method string")
    per_listener = judged.withColumn("method", F.explode(F.array(F.lit("history"), F.lit("popular"))))
    per_listener = per_listener.join(found, ["user_id", "method"], "left").na.fill(0, ["suggested", "hits"])
    totals = per_listener.groupBy("method").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("suggested").alias("suggested"),
        F.sum("hits").alias("hits"),
        F.avg(F.col("hits") / F.col("wanted")).alias("recall"),
    )
    return (
        methods.join(totals, "method", "left")
        .na.fill(0, ["listeners", "suggested", "hits"])
        .select("method", "listeners", "suggested", "hits", F.try_divide("hits", "suggested").alias("precision"), "recall")
    )


_UNIT = "list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector)))"
_MEANS = ", ".join(f"sum(c.plays * u.u[{d}]) / sum(c.plays)" for d in range(1, 23))

EVALUATE_SUGGESTIONS_SQL = f"""
WITH {PLAYS_CTE},
{TRACK_VECTORS_CTE},
p AS (SELECT *, ts < (SELECT max(ts) FROM plays WHERE user_id IS NOT NULL) - INTERVAL 7 DAY AS past
      FROM plays WHERE user_id IS NOT NULL),
c AS (SELECT user_id, track_id, count(*) AS plays FROM p WHERE past GROUP BY ALL),
target AS (
    SELECT DISTINCT user_id, track_id FROM p SEMI JOIN tv USING (track_id) ANTI JOIN c USING (user_id, track_id)
    WHERE NOT past
),
u AS (SELECT track_id, {_UNIT} AS u FROM tv WHERE list_dot_product(vector, vector) > 0),
profiles AS (SELECT c.user_id, [{_MEANS}] AS profile FROM c JOIN u USING (track_id) GROUP BY c.user_id),
judged AS (SELECT user_id, count(*) AS wanted FROM target SEMI JOIN profiles USING (user_id) GROUP BY user_id),
popular AS (SELECT tv.track_id, count(c.user_id) AS listeners FROM tv LEFT JOIN c USING (track_id) GROUP BY ALL),
candidates AS (
    SELECT j.user_id, tv.track_id, {angular_sql('f.profile', 'tv.vector')} AS distance, o.listeners
    FROM judged j JOIN profiles f USING (user_id) JOIN tv ON true JOIN popular o USING (track_id)
    ANTI JOIN c ON c.user_id = j.user_id AND c.track_id = tv.track_id
),
ranked AS (
    SELECT user_id, track_id, row_number() OVER (PARTITION BY user_id ORDER BY distance, track_id) AS history,
           row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, track_id) AS popular
    FROM candidates
),
s AS (SELECT 'history' AS method, user_id, track_id FROM ranked WHERE history <= 5
      UNION ALL SELECT 'popular', user_id, track_id FROM ranked WHERE popular <= 5),
found AS (
    SELECT method, s.user_id, count(*) AS suggested, count(t.track_id) AS hits
    FROM s LEFT JOIN target t ON s.user_id = t.user_id AND s.track_id = t.track_id GROUP BY ALL
)
SELECT m.method, count(j.user_id) AS listeners, CAST(coalesce(sum(suggested), 0) AS BIGINT) AS suggested,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, sum(hits) / nullif(sum(suggested), 0) AS precision,
       avg(CASE WHEN j.user_id IS NOT NULL THEN coalesce(hits, 0) / wanted END) AS recall
FROM (VALUES ('history'), ('popular')) m(method) LEFT JOIN judged j ON true
LEFT JOIN found f ON f.method = m.method AND f.user_id = j.user_id GROUP BY m.method
"""
