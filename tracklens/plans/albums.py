"""The player's page of suggested albums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.labels import artist_group, audio_url, song_label
from tracklens.functions.vectors import unit
from tracklens.operators import neighbours as N
from tracklens.operators.numbering import number_rows
from tracklens.plans.catalog import GROUP_SQL, LABEL_SQL, URL_SQL
from tracklens.plans.plays import PROFILES_CTE, run_plays
from tracklens.plans.recommend import load_track_vectors
from tracklens.plans.sql import angular_sql
from tracklens.session import prepare
from tracklens.sources.tables import read_table

DIMENSIONS = 22


def album_songs(catalog: DataFrame) -> DataFrame:
    """``artist_group, album, track_id, label, url``: every album's tracks, each once.

    Where rows of a repeated track differ, the smallest label and the smallest URL are taken.
    Rows without an album, or with an empty one, belong to none.
    """
    rows = catalog.where(F.col("album") != "").select(
        artist_group("artist").alias("artist_group"), "album", "track_id", song_label().alias("label"), audio_url().alias("url")
    )
    return rows.groupBy("artist_group", "album", "track_id").agg(F.min("label").alias("label"), F.min("url").alias("url"))


def album_vectors(songs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``artist_group, album, vector``: the mean direction of each album's tracks that have one."""
    directions = vectors.where(F.exists("vector", lambda x: x != 0)).select("track_id", unit("vector").alias("_u"))
    means = songs.join(directions, "track_id").groupBy("artist_group", "album").agg(
        *[F.avg(F.col("_u")[d]).alias(f"_m{d}") for d in range(DIMENSIONS)]
    )
    return means.select("artist_group", "album", F.array(*[f"_m{d}" for d in range(DIMENSIONS)]).alias("vector"))


def suggest_albums(catalog: DataFrame, vectors: DataFrame, profiles: DataFrame, counts: DataFrame, k: int = 5) -> DataFrame:
    """The k albums nearest each listener's taste of which they have played no track, with songs to play.

    Equally near albums rank by artist group, then by album. Albums are numbered in that
    order, so the neighbour search needs no more than their numbers.
    """
    songs = album_songs(catalog).checkpoint()
    albums = number_rows(album_vectors(songs, vectors), [F.asc("artist_group"), F.asc("album")]).checkpoint()
    numbers = albums.select("artist_group", "album", "position")
    numbered = songs.join(numbers, ["artist_group", "album"])
    played = counts.join(numbered.select("track_id", "position"), "track_id").select(
        F.col("user_id").alias("query_id"), F.col("position").alias("item_id")
    )
    nearest = N.exact_neighbours_of_vectors(
        profiles, albums, k,
        target_id="user_id", target_vec="profile", item_id="position", item_vec="vector", exclude=played.distinct(),
    ).withColumnRenamed("item_id", "position").checkpoint()
    lists = (
        numbered.join(nearest.select("position").distinct(), "position", "left_semi")
        .groupBy("position", "artist_group", "album")
        .agg(F.array_sort(F.collect_list(F.struct("track_id", "label", "url"))).alias("songs"))
    )
    return nearest.join(lists, "position").select(
        F.col("query_id").alias("user_id"), "rank", "artist_group", "album", "distance", "songs"
    )


def suggested_albums_page(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each listener's five suggested albums, from the play stream and the catalog."""
    prepare(spark)
    state = run_plays(spark, root, ("counts", "profiles"), state_dir)
    catalog, vectors = read_table(spark, root, "track_catalog"), load_track_vectors(spark, root)
    return suggest_albums(catalog, vectors, state.profiles.read(), state.counts.read())


_MEANS = ", ".join(f"avg(u.u[{d}])" for d in range(1, DIMENSIONS + 1))

SUGGESTED_ALBUMS_PAGE_SQL = f"""
WITH {PROFILES_CTE},
songs AS (
    SELECT artist_group, album, track_id, min(label) AS label, min(url) AS url
    FROM (SELECT {GROUP_SQL} AS artist_group, album, track_id, {LABEL_SQL} AS label, {URL_SQL} AS url
          FROM track_catalog WHERE album <> '')
    GROUP BY ALL
),
albums AS (
    SELECT artist_group, album, [{_MEANS}] AS vector FROM songs JOIN u USING (track_id) GROUP BY artist_group, album
),
played AS (SELECT DISTINCT c.user_id, s.artist_group, s.album FROM counts c JOIN songs s USING (track_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, artist_group, album) AS rank
    FROM (SELECT p.user_id, a.artist_group, a.album, {angular_sql('p.profile', 'a.vector')} AS distance
          FROM profiles p JOIN albums a ON true ANTI JOIN played x
          ON x.user_id = p.user_id AND x.artist_group = a.artist_group AND x.album = a.album)
),
lists AS (
    SELECT artist_group, album, list({{'track_id': track_id, 'label': label, 'url': url}} ORDER BY track_id) AS songs
    FROM songs GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist_group, album, distance, songs
FROM ranked JOIN lists USING (artist_group, album) WHERE rank <= 5
"""
