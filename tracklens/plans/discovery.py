"""Discovery jobs beyond single-track search: artists that sound alike, the most
played tracks, and the cost and recall of the angular index at each bucket width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.labels import artist_group
from tracklens.functions.vectors import unit
from tracklens.operators import index as IX
from tracklens.operators import neighbours as N
from tracklens.operators.numbering import number_rows
from tracklens.plans.neighbours import DEFAULT_SEED, DEFAULT_TABLES, RECALL_SAMPLE, _track_items
from tracklens.plans.plays import PLAYS_CTE
from tracklens.plans.recommend import load_track_vectors
from tracklens.plans.sql import TRACK_VECTORS_CTE, angular_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table
from tracklens.streaming.plays import first_received

DIMS = 22


def artist_vectors(vectors: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist_group, n_tracks, vector): the mean unit vector of each artist group's
    tracks (distinct catalog pairs; all-zero vectors left out)."""
    pairs = catalog.select(artist_group("artist").alias("artist_group"), "track_id").distinct()
    u = vectors.select("track_id", unit("vector").alias("_u")).where(F.exists("_u", lambda x: x != 0))
    joined = pairs.join(u, "track_id")
    agg = joined.groupBy("artist_group").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(F.col("_u")[d]).alias(f"_m{d}") for d in range(DIMS)]
    )
    return agg.select("artist_group", "n_tracks", F.array(*[F.col(f"_m{d}") for d in range(DIMS)]).alias("vector"))


def similar_artists(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every artist group, the k groups whose mean track direction is nearest."""
    prepare(spark)
    vectors = load_track_vectors(spark, root)
    artists = artist_vectors(vectors, read_table(spark, root, "track_catalog"))
    numbered = number_rows(artists, ["artist_group"], out="artist_no").checkpoint()
    nb = N.exact_neighbours(numbered, k, None, id_col="artist_no", vec_col="vector")
    names = numbered.select("artist_no", "artist_group", "n_tracks")
    q = names.select(F.col("artist_no").alias("query_id"), "artist_group", "n_tracks")
    x = names.select(F.col("artist_no").alias("item_id"), F.col("artist_group").alias("similar_artist"))
    return nb.join(q, "query_id").join(x, "item_id").select(
        "artist_group", "n_tracks", "rank", "similar_artist", "distance"
    )


_AVGS = ", ".join(f"avg(u[{d}])" for d in range(1, DIMS + 1))

SIMILAR_ARTISTS_SQL = f"""
WITH {TRACK_VECTORS_CTE},
pairs AS (
    SELECT DISTINCT CASE WHEN artist IS NULL OR artist = '' THEN 'Unknown Artist' ELSE artist END AS artist_group,
           track_id
    FROM track_catalog
),
u AS (
    SELECT track_id, list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector))) AS u
    FROM tv WHERE list_dot_product(vector, vector) > 0
),
a AS (
    SELECT p.artist_group, count(*) AS n_tracks, [{_AVGS}] AS v
    FROM pairs p JOIN u ON p.track_id = u.track_id GROUP BY p.artist_group
),
cand AS (
    SELECT x.artist_group, x.n_tracks, y.artist_group AS similar_artist, {angular_sql('x.v', 'y.v')} AS distance
    FROM a x JOIN a y ON x.artist_group <> y.artist_group
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_group ORDER BY distance, similar_artist) AS rank FROM cand
)
SELECT artist_group, n_tracks, CAST(rank AS INTEGER) AS rank, similar_artist, distance FROM ranked WHERE rank <= 5
"""


def top_played_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k tracks with the most distinct listeners (then plays, then track id),
    counted over deduplicated plays; anonymous plays count as plays only."""
    prepare(spark)
    events = read_table(spark, root, "play_events").where(F.col("track_id").isNotNull())
    plays = first_received(events)
    per_track = plays.groupBy("track_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )
    top = per_track.orderBy(F.col("listeners").desc(), F.col("plays").desc(), F.col("track_id").asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    ).select("rank", "track_id", "listeners", "plays")


def _rank_window():
    from pyspark.sql import Window

    # Over at most k rows, after the limit.
    return Window.orderBy(F.col("listeners").desc(), F.col("plays").desc(), F.col("track_id").asc())


TOP_PLAYED_TRACKS_SQL = f"""
WITH {PLAYS_CTE},
t AS (SELECT track_id, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM plays GROUP BY track_id)
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, track_id) AS INTEGER) AS rank,
       track_id, listeners, plays
FROM t ORDER BY listeners DESC, plays DESC, track_id LIMIT 10
"""


def index_quality_report(
    spark: SparkSession, root: str, n_tables: int = DEFAULT_TABLES, seed: int = DEFAULT_SEED, k: int = 5,
    max_bits: int | None = None,
) -> DataFrame:
    """For each bucket width 1..max_bits of the track index: recall@k on sampled
    queries and the share of all pairs the search scores, so the width can be
    chosen by measured cost. One signature pass serves every width, since the
    planes of fewer bits are a prefix of those of more bits."""
    prepare(spark)
    items = _track_items(spark, root)
    n = items.count()
    first = items.select(F.size("ivec").alias("d")).first()
    dim = int(first["d"]) if first else 0
    top = max_bits or IX.default_bits(n, bucket_rows=16)
    queries = IX.sample_queries(items, RECALL_SAMPLE, seed).checkpoint()
    exact = N.exact_neighbours(
        items.withColumnRenamed("item_id", "id").withColumnRenamed("ivec", "vec"), k, queries, id_col="id", vec_col="vec"
    )
    pairs = (
        exact.join(items.select(F.col("item_id").alias("query_id"), F.col("ivec").alias("qv")), "query_id")
        .join(items, "item_id")
        .select("qv", "ivec")
        .toArrow()
    )
    planes = IX.hyperplanes(n_tables, top, dim, seed)
    if pairs.num_rows:
        found = IX.recall_by_layout(
            N._matrix(pairs.column("qv"), pairs.num_rows), N._matrix(pairs.column("ivec"), pairs.num_rows), planes
        )
        recalls = [found[b, 1] for b in range(1, top + 1)]
    else:
        recalls = [1.0] * top
    index = IX.build_index(items, n_tables, top, seed, dim).checkpoint()
    shares = []
    for b in range(1, top + 1):
        sizes = index.groupBy("table_no", F.col("bucket").bitwiseAND(F.lit((1 << b) - 1)).alias("_b")).count()
        total = sizes.agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
        shares.append(total / (n_tables * max(n, 1) ** 2))
    rows = [(b, float(recalls[b - 1]), float(shares[b - 1])) for b in range(1, top + 1)]
    return spark.createDataFrame(rows, "n_bits int, recall double, pair_share double")
