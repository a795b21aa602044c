"""The player page's text rules, as column expressions.

The page groups songs by ``song.artist || 'Unknown Artist'``, so a NULL or empty
artist falls into one group and every other spelling is its own group. It prints a
song as a template literal, where a missing value shows as the text ``null`` and an
empty one as nothing, and it plays ``'static/mp3/' + song.file``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ARTIST = "Unknown Artist"
AUDIO_URL_PREFIX = "static/mp3/"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def js_text(x: Column | str) -> Column:
    """A value as a JavaScript template prints it: NULL becomes ``null``."""
    return F.coalesce(_c(x).cast("string"), F.lit("null"))


def artist_group(artist: Column | str = "artist") -> Column:
    a = _c(artist)
    return F.when(a.isNull() | (a == ""), F.lit(UNKNOWN_ARTIST)).otherwise(a)


def song_label(title="title", album="album", duration="duration") -> Column:
    return F.concat(js_text(title), F.lit(" - "), js_text(album), F.lit(" - "), js_text(duration))


def audio_url(file: Column | str = "file") -> Column:
    return F.concat(F.lit(AUDIO_URL_PREFIX), js_text(file))
