"""Jobs behind the artist page: labels, artist groups, the page data, and the
similar-track request the page sends when a song is played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import catalog as C
from tracklens.operators import neighbours as N
from tracklens.plans.recommend import load_track_vectors, with_neighbour_tags
from tracklens.plans.sql import SIMILAR_TRACKS_CTE, tag_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_catalog")


def catalog_labels(spark: SparkSession, root: str) -> DataFrame:
    """Artist group, display label and audio URL of every feed row."""
    return C.catalog_labels(_catalog(spark, root))


GROUP_SQL = "CASE WHEN artist IS NULL OR artist = '' THEN 'Unknown Artist' ELSE artist END"
LABEL_SQL = "coalesce(title, 'null') || ' - ' || coalesce(album, 'null') || ' - ' || coalesce(duration, 'null')"
URL_SQL = "'static/mp3/' || coalesce(file, 'null')"

CATALOG_LABELS_SQL = f"""
SELECT track_id, {GROUP_SQL} AS artist_group, {LABEL_SQL} AS label, {URL_SQL} AS url FROM track_catalog
"""


def group_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows under their artist group, with 0-based positions in feed order."""
    prepare(spark)
    return C.group_by_artist(_catalog(spark, root))


GROUPED_CTE = f"""
grouped AS (
    SELECT {GROUP_SQL} AS artist_group, track_id, title, album, duration, file FROM track_catalog
),
positioned AS (
    SELECT artist_group,
           CAST(row_number() OVER (PARTITION BY artist_group ORDER BY track_id, title NULLS FIRST,
                album NULLS FIRST, duration NULLS FIRST, file NULLS FIRST) - 1 AS INTEGER) AS position,
           track_id, title, album, duration, file
    FROM grouped
)"""

GROUP_BY_ARTIST_SQL = f"WITH {GROUPED_CTE} SELECT * FROM positioned"


def artist_catalog_page(spark: SparkSession, root: str) -> DataFrame:
    """Each artist group with its songs' positions, labels and audio URLs."""
    prepare(spark)
    return C.artist_catalog_page(_catalog(spark, root))


ARTIST_CATALOG_PAGE_SQL = f"""
WITH {GROUPED_CTE}
SELECT artist_group, CAST(count(*) AS INTEGER) AS n_songs,
       list({{'position': position, 'track_id': track_id, 'label': {LABEL_SQL}, 'url': {URL_SQL}}}
            ORDER BY position) AS songs
FROM positioned GROUP BY artist_group
"""


def similar_by_page_position(spark: SparkSession, root: str, requests=None, k: int = 5) -> DataFrame:
    """Neighbours of songs named by (artist group, position within the group).

    ``requests``: (artist_group, position) pairs as a list or DataFrame; by default
    every position of every group on the page.
    """
    prepare(spark)
    catalog = _catalog(spark, root)
    positions = C.group_by_artist(catalog).select("artist_group", "position", "track_id")
    if requests is None:
        wanted = positions
    else:
        if not isinstance(requests, DataFrame):
            requests = spark.createDataFrame([(g, int(p)) for g, p in requests], "artist_group string, position int")
        wanted = requests.select("artist_group", F.col("position").cast("int")).join(
            positions, ["artist_group", "position"]
        )
    wanted = wanted.checkpoint()
    docs = read_table(spark, root, "feature_docs")
    vectors = load_track_vectors(spark, root)
    queries = wanted.select(F.col("track_id").alias("query_id")).distinct()
    nb = with_neighbour_tags(
        N.exact_neighbours(vectors, k, queries, id_col="track_id", vec_col="vector"), vectors, docs
    )
    return wanted.join(nb, wanted["track_id"] == nb["query_id"]).select(
        "artist_group",
        "position",
        "query_id",
        "rank",
        nb["track_id"],
        "distance",
        "title",
        "artist",
        "album",
        "genre",
    )


SIMILAR_BY_PAGE_POSITION_SQL = f"""
WITH {GROUPED_CTE}, {SIMILAR_TRACKS_CTE[SIMILAR_TRACKS_CTE.index('fv_raw AS'):]},
tagged AS (
    SELECT nb.query_id, nb.rank, nb.track_id, nb.distance, d.metadata
    FROM nb JOIN tv ON nb.track_id = tv.track_id JOIN feature_docs d ON d._id.oid = tv.oid
)
SELECT p.artist_group, p.position, t.query_id, t.rank, t.track_id, t.distance,
       {tag_sql('title')} AS title, {tag_sql('artist')} AS artist,
       {tag_sql('album')} AS album, {tag_sql('genre')} AS genre
FROM positioned p JOIN tagged t ON p.track_id = t.query_id
"""
