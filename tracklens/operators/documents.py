"""Operations on stored feature documents.

A document holds a track's 20 x k PCA scores (``mfcc``) and its min-max scaled
centroid and zero-crossing series (1 x T each), with its tags as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.metadata import is_json_object, tags_struct
from tracklens.functions.paths import rel_path
from tracklens.operators.numbering import number_rows

N_FEATURES = 22
N_MFCC_ITEMS = 20


def with_oid(docs: DataFrame) -> DataFrame:
    return docs.withColumn("oid", F.col("_id.oid"))


def filter_by_ids(df: DataFrame, ids, col: str = "oid") -> DataFrame:
    """Rows whose ``col`` is among ``ids``: ``isin`` for a Python list, a left semi
    join for a one-column DataFrame (which may be as large as the data)."""
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("_id_key")).distinct()
        return df.join(keys, df[col] == keys["_id_key"], "left_semi")
    return df.where(F.col(col).isin(list(ids)))


def read_documents(docs: DataFrame) -> DataFrame:
    """Typed view of documents: ids, relative path, matrix shapes and tags."""
    mfcc = F.col("mfcc")
    out = docs.select(
        F.col("_id.oid").alias("oid"),
        "file_name",
        rel_path("file_name").alias("rel_path"),
        F.size(mfcc).alias("_n_rows"),
        F.size(F.get(mfcc, 0)).alias("_k"),
        F.size(F.get(F.col("spectral_centroid"), 0)).alias("_n_frames"),
        is_json_object("metadata").alias("has_metadata"),
        tags_struct("metadata").alias("_tags"),
    )
    # size() of NULL is -1 in Spark; the table reports a missing shape as NULL.
    return out.select(
        "oid",
        "file_name",
        "rel_path",
        F.when(F.col("_n_rows") >= 0, F.col("_n_rows")).alias("n_rows"),
        F.when(F.col("_k") >= 0, F.col("_k")).alias("k"),
        F.when(F.col("_n_frames") >= 0, F.col("_n_frames")).alias("n_frames"),
        "has_metadata",
        *[F.col(f"_tags.{name}").alias(name) for name in ("title", "artist", "album", "genre", "length")],
    )


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """One document per relative path: the one with the greatest oid."""
    keyed = docs.select(
        rel_path("file_name").alias("rel_path"),
        F.col("_id.oid").alias("oid"),
        "file_name",
    )
    return keyed.groupBy("rel_path").agg(
        F.max_by(F.struct("oid", "file_name"), "oid").alias("_kept"),
        F.count(F.lit(1)).alias("copies"),
    ).select("rel_path", "_kept.oid", "_kept.file_name", "copies")


def feature_vector_column() -> Column:
    """The 22 values: the first 20 items of the row-by-row flattened mfcc matrix,
    then frame 0 of the centroid and of the zero-crossing series."""
    flat = F.flatten(F.col("mfcc"))
    return F.concat(
        F.slice(flat, 1, N_MFCC_ITEMS),
        F.array(
            F.get(F.get(F.col("spectral_centroid"), 0), 0),
            F.get(F.get(F.col("zero_crossing_rate"), 0), 0),
        ),
    )


def feature_vectors(docs: DataFrame, keep_rel_path: bool = False) -> DataFrame:
    """One 22-value vector per document that yields a full, finite vector."""
    cols = [F.col("_id.oid").alias("oid"), "file_name"]
    if keep_rel_path:
        cols.append(rel_path("file_name").alias("rel_path"))
    out = docs.select(*cols, F.size(F.flatten("mfcc")).alias("_n"), feature_vector_column().alias("features"))
    valid = (
        (F.col("_n") >= N_MFCC_ITEMS)
        & (F.size("features") == N_FEATURES)
        & ~F.exists("features", lambda x: x.isNull() | F.isnan(x))
    )
    return out.where(F.coalesce(valid, F.lit(False))).drop("_n")


def unit_variance_scales(vectors: DataFrame, col: str = "features", dims: int = N_FEATURES) -> list[float]:
    """Per-dimension divisors: the sample standard deviation, 0 when undefined.

    Only these ``dims`` numbers reach the driver.
    """
    row = vectors.agg(*[F.stddev_samp(F.get(F.col(col), d)).alias(f"s{d}") for d in range(dims)]).first()
    return [float(row[f"s{d}"]) if row[f"s{d}"] is not None else 0.0 for d in range(dims)]


def scale_unit_variance(vectors: DataFrame, col: str = "features", out: str = "scaled", scales=None) -> DataFrame:
    """Divide every dimension by its sample standard deviation, without centring;
    a dimension with deviation 0 or undefined scales to 0."""
    if scales is None:
        scales = unit_variance_scales(vectors, col)
    s = F.array(*[F.lit(float(v)) for v in scales])
    scaled = F.zip_with(
        F.col(col), s, lambda x, d: F.when((d == 0) | F.isnan(d), F.lit(0.0)).otherwise(x / d)
    )
    return vectors.withColumn(out, scaled)


def catalog_files(catalog: DataFrame) -> DataFrame:
    """Distinct (track_id, file) pairs of the catalog, files present."""
    return catalog.select("track_id", "file").where(F.col("file").isNotNull()).distinct()


def track_vectors(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog track's scaled vector from its newest document (greatest oid).

    Scaling uses every document's vector, copies included, as training does.
    """
    vectors = feature_vectors(docs, keep_rel_path=True)
    scaled = scale_unit_variance(vectors).select("oid", "rel_path", "scaled")
    files = catalog_files(catalog)
    joined = files.join(scaled, files["file"] == scaled["rel_path"])
    return joined.groupBy("track_id").agg(
        F.max_by(F.struct("oid", F.col("scaled").alias("vector")), "oid").alias("_v")
    ).select("track_id", "_v.oid", "_v.vector")


def newest_documents_of_tracks(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(track_id, oid, metadata) of each track's newest document, any document."""
    d = docs.select(F.col("_id.oid").alias("oid"), rel_path("file_name").alias("rel_path"), "metadata")
    c = catalog_files(catalog)
    return c.join(d, c["file"] == d["rel_path"]).groupBy("track_id").agg(
        F.max_by(F.struct("oid", "metadata"), "oid").alias("_d")
    ).select("track_id", "_d.oid", "_d.metadata")


def document_tags(docs: DataFrame) -> DataFrame:
    """(oid, title, artist, album, genre) from each document's metadata object."""
    return docs.select(F.col("_id.oid").alias("oid"), tags_struct("metadata").alias("_t")).select(
        "oid", "_t.title", "_t.artist", "_t.album", "_t.genre"
    )


def explode_doc_frames(docs: DataFrame) -> DataFrame:
    """One row per position of each document's first centroid row."""
    first_c = F.get(F.col("spectral_centroid"), 0)
    first_z = F.get(F.col("zero_crossing_rate"), 0)
    base = docs.select(F.col("_id.oid").alias("oid"), first_c.alias("_c"), first_z.alias("_z"))
    return base.select("oid", "_z", F.posexplode("_c").alias("frame_idx", "centroid")).select(
        "oid", F.col("frame_idx").cast("int").alias("frame_idx"), "centroid", F.get(F.col("_z"), F.col("frame_idx")).alias("zcr")
    )


def validate_documents(docs: DataFrame, k: int = 19) -> DataFrame:
    """Each document's first failing check against the current component count.

    Reasons in order: ``no_mfcc``, ``bad_shape``, ``stale_k``, ``no_frames``,
    ``frame_mismatch``, ``out_of_range``, ``copy``, else ``ok``.
    """
    mfcc = F.col("mfcc")
    sc, zc = F.col("spectral_centroid"), F.col("zero_crossing_rate")
    row_len = F.size(F.get(mfcc, 0))
    unequal = F.exists(mfcc, lambda r: F.coalesce(F.size(r) != row_len, F.lit(True)))
    sc0, zc0 = F.get(sc, 0), F.get(zc, 0)

    def bad_value(x):
        return x.isNull() | F.isnan(x) | (x < 0) | (x > 1)

    out_of_range = F.exists(sc0, bad_value) | F.exists(zc0, bad_value)
    rel = rel_path("file_name")
    keyed = docs.withColumn("rel_path", rel)
    # Newest oid per file by a partial aggregate and a join, so a file with many
    # copies never gathers its rows in one window partition.
    newest = keyed.groupBy("rel_path").agg(F.max(F.col("_id.oid")).alias("_newest"))
    keyed = keyed.join(newest, "rel_path", "left")
    reason = (
        F.when(mfcc.isNull() | (F.size(mfcc) == 0), "no_mfcc")
        .when((F.size(mfcc) != 20) | unequal, "bad_shape")
        .when(row_len != k, "stale_k")
        .when(
            sc.isNull() | zc.isNull() | (F.size(sc) == 0) | (F.size(zc) == 0)
            | F.coalesce(F.size(sc0) <= 0, F.lit(True)) | F.coalesce(F.size(zc0) <= 0, F.lit(True)),
            "no_frames",
        )
        .when(F.size(sc0) != F.size(zc0), "frame_mismatch")
        .when(out_of_range, "out_of_range")
        .when(F.col("_id.oid") < F.col("_newest"), "copy")
        .otherwise("ok")
    )
    return keyed.select(F.col("_id.oid").alias("oid"), "rel_path", reason.alias("reason"))


def resolve_positions(docs: DataFrame, positions) -> DataFrame:
    """The documents at dense 0-based positions in ascending oid order.

    ``positions`` is a list of ints or a one-column DataFrame; positions outside
    0..n-1 give no row and repeated ones repeat their row.
    """
    ids = docs.select(F.col("_id.oid").alias("oid"), "file_name")
    numbered = number_rows(ids, ["oid"])
    if isinstance(positions, DataFrame):
        wanted = positions.select(F.col(positions.columns[0]).cast("long").alias("position"))
    else:
        wanted = docs.sparkSession.createDataFrame([(int(p),) for p in positions], "position long")
    return wanted.join(numbered, "position").select("position", "oid", "file_name")
