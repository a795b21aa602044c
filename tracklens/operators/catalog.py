"""The player page's views of the song feed: artist groups, labels, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.labels import artist_group, audio_url, song_label
from tracklens.operators.numbering import number_rows

# Feed order within an artist: track id, then the other fields so that differing
# copies of a repeated track get a reproducible order.
def feed_order():
    return [
        F.col("track_id").asc(),
        F.col("title").asc_nulls_first(),
        F.col("album").asc_nulls_first(),
        F.col("duration").asc_nulls_first(),
        F.col("file").asc_nulls_first(),
    ]


def catalog_labels(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "track_id",
        artist_group("artist").alias("artist_group"),
        song_label().alias("label"),
        audio_url().alias("url"),
    )


def group_by_artist(catalog: DataFrame) -> DataFrame:
    """Every feed row with its 0-based position within its artist group."""
    grouped = catalog.select(
        artist_group("artist").alias("artist_group"), "track_id", "title", "album", "duration", "file"
    )
    numbered = number_rows(grouped, feed_order(), group_cols=["artist_group"])
    return numbered.select(
        "artist_group",
        F.col("position").cast("int").alias("position"),
        "track_id",
        "title",
        "album",
        "duration",
        "file",
    )


def artist_catalog_page(catalog: DataFrame) -> DataFrame:
    """One row per artist group with its songs in feed order.

    The song list is built by a partial aggregate (map-side lists merged per group)
    and sorted by position once per group.
    """
    positioned = group_by_artist(catalog).select(
        "artist_group",
        F.struct(
            "position",
            "track_id",
            song_label().alias("label"),
            audio_url().alias("url"),
        ).alias("song"),
    )
    return positioned.groupBy("artist_group").agg(
        F.array_sort(F.collect_list("song")).alias("songs"),
    ).select("artist_group", F.size("songs").cast("int").alias("n_songs"), "songs")
