"""Recommendation jobs over a folder of the service's tables.

``recommend_tracks`` is the flagship: for query tracks, the five tracks whose scaled
feature vectors point most nearly the same way, with each neighbour's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import documents as D
from tracklens.operators import neighbours as N
from tracklens.plans.sql import SIMILAR_TRACKS_CTE, tag_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table


def load_track_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(track_id, oid, vector) for every catalog track with a usable document,
    checkpointed because neighbour search reads it several times."""
    docs = read_table(spark, root, "feature_docs")
    catalog = read_table(spark, root, "track_catalog")
    return D.track_vectors(docs, catalog).checkpoint()


def first_track(vectors: DataFrame) -> list[int]:
    """The track of the store's first document (smallest oid), as the script's
    example query asks for its first item."""
    row = vectors.orderBy("oid", "track_id").select("track_id").first()
    return [] if row is None else [int(row[0])]


def with_neighbour_tags(neighbours: DataFrame, vectors: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach title, artist, album and genre of each neighbour's chosen document."""
    chosen = vectors.select(F.col("track_id"), F.col("oid"))
    tags = D.document_tags(docs)
    return (
        neighbours.join(chosen, neighbours["item_id"] == chosen["track_id"], "left")
        .drop("track_id")
        .join(tags, "oid", "left")
        .select(
            "query_id",
            "rank",
            F.col("item_id").alias("track_id"),
            "distance",
            "title",
            "artist",
            "album",
            "genre",
        )
    )


def similar_tracks_exact(spark: SparkSession, root: str, query_ids=None, k: int = 5) -> DataFrame:
    """Exact top-k tracks by angular distance of their scaled feature vectors."""
    prepare(spark)
    vectors = load_track_vectors(spark, root)
    nb = N.exact_neighbours(vectors, k, query_ids, id_col="track_id", vec_col="vector")
    return nb.select("query_id", "rank", F.col("item_id").alias("track_id"), "distance")


SIMILAR_TRACKS_EXACT_SQL = f"WITH {SIMILAR_TRACKS_CTE} SELECT query_id, rank, track_id, distance FROM nb"


def recommend_tracks(spark: SparkSession, root: str, query_ids=None, k: int = 5) -> DataFrame:
    """Exact top-k similar tracks with the neighbours' tags, for ``query_ids``
    (default: every track with a vector)."""
    prepare(spark)
    docs = read_table(spark, root, "feature_docs")
    vectors = load_track_vectors(spark, root)
    nb = N.exact_neighbours(vectors, k, query_ids, id_col="track_id", vec_col="vector")
    return with_neighbour_tags(nb, vectors, docs)


RECOMMEND_TRACKS_SQL = f"""
WITH {SIMILAR_TRACKS_CTE},
tagged AS (
    SELECT nb.query_id, nb.rank, nb.track_id, nb.distance, d.metadata
    FROM nb JOIN tv ON nb.track_id = tv.track_id
    JOIN feature_docs d ON d._id.oid = tv.oid
)
SELECT query_id, rank, track_id, distance, {tag_sql('title')} AS title, {tag_sql('artist')} AS artist,
       {tag_sql('album')} AS album, {tag_sql('genre')} AS genre
FROM tagged
"""


def recommend_for_first_track(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five rows of the store's first track: the entry point's example."""
    prepare(spark)
    docs = read_table(spark, root, "feature_docs")
    vectors = load_track_vectors(spark, root)
    nb = N.exact_neighbours(vectors, k, first_track(vectors), id_col="track_id", vec_col="vector")
    return with_neighbour_tags(nb, vectors, docs)
