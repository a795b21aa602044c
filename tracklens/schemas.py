"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

TAG_FIELDS = ("title", "artist", "album", "genre", "length")

TAGS = T.StructType([T.StructField(name, T.StringType(), True) for name in TAG_FIELDS])

MATRIX = T.ArrayType(T.ArrayType(T.DoubleType(), True), True)

FEATURE_DOCS = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("oid", T.StringType(), True)]), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("mfcc", MATRIX, True),
        T.StructField("spectral_centroid", MATRIX, True),
        T.StructField("zero_crossing_rate", MATRIX, True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

AUDIO_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

PROCESSED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
    ]
)

TRACK_CATALOG = T.StructType(
    [
        T.StructField("track_id", T.LongType(), True),
        T.StructField("artist", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("album", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("duration", T.StringType(), True),
        T.StructField("file", T.StringType(), True),
    ]
)

TRACK_FRAMES = T.StructType(
    [
        T.StructField("track_id", T.LongType(), True),
        T.StructField("frame_idx", T.IntegerType(), True),
        T.StructField("mfcc", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("centroid", T.DoubleType(), True),
        T.StructField("zcr", T.DoubleType(), True),
    ]
)

PLAY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("track_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType(), True),
        T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

TABLES = {
    "feature_docs": FEATURE_DOCS,
    "audio_files": AUDIO_FILES,
    "processed_files": PROCESSED_FILES,
    "track_catalog": TRACK_CATALOG,
    "track_frames": TRACK_FRAMES,
    "play_events": PLAY_EVENTS,
    "embeddings": EMBEDDINGS,
}
