"""From a folder of audio files to recommendations, through one store of feature documents.

The store is a tables folder of its own: it holds ``feature_docs`` in the same form as the
service's table, so every document job, training included, runs on it as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.paths import has_suffix
from tracklens.operators import audio as A
from tracklens.operators import documents as D
from tracklens.operators import frames as FR
from tracklens.operators import neighbours as N
from tracklens.operators.numbering import number_rows
from tracklens.plans.audio import documents_from_pass, numbered_frames, run_extraction
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import read_table, table_path
from tracklens.sources.versions import write_version


def store_corpus(files: DataFrame, store: str, decoder=None) -> DataFrame:
    """Extract ``files`` into the tables folder ``store``; returns its documents.

    The number of components is chosen from the frames of all usable files. Every run
    writes a new version of the whole table, so a file never has two documents. Files
    without one are in ``<store>/set_aside``: ``path, reason``, which is ``empty``,
    ``undecodable`` or ``too_short`` (fewer frames than components).
    """
    passed = run_extraction(files, f"{store}/pass", 1, decoder)
    k = FR.components_for(numbered_frames(passed)[1])
    write_version(documents_from_pass(passed, k), table_path(store, "feature_docs"))
    n_frames = passed.where("reason is null").groupBy("path").agg(F.count("*").alias("n"))
    short = n_frames.where(F.col("n") < k).select("path", F.lit("too_short").alias("reason"))
    write_version(passed.where("reason is not null").select("path", "reason").unionByName(short), f"{store}/set_aside")
    return read_table(files.sparkSession, store, "feature_docs")


def corpus_to_recommendations(
    spark: SparkSession,
    root: str,
    suffix: str = ".mp3",
    n: int | None = None,
    query_paths: Sequence[str] | None = None,
    store: str | None = None,
    k: int = 5,
    decoder=None,
) -> DataFrame:
    """Each file's ``k`` most similar files, with their own tags.

    ``n`` limits the corpus to the files in its folders 000 to n - 1. The documents stay in
    ``store`` for other jobs. The built-in decoder reads WAV; others, such as MP3, need one.
    """
    prepare(spark)
    files = read_table(spark, root, "audio_files").where(has_suffix("path", suffix))
    if n is not None:
        files = files.join(A.select_shards(files, n, suffix).select("path"), "path", "left_semi")
    docs = store_corpus(files, store or work_dir(spark, "corpus_store"), decoder)
    vectors = D.scale_unit_variance(D.feature_vectors(docs)).select("oid", "file_name", "scaled")
    # Items are numbered in the order of their paths, so equal distances rank by path.
    paths = files.select("path", F.regexp_replace("path", "^file:", "").alias("file_name"))
    items = number_rows(vectors.join(paths, "file_name"), ["path"], out="item_id").checkpoint()
    queries = None if query_paths is None else items.where(F.col("path").isin(list(query_paths))).select("item_id")
    nearest = N.exact_neighbours(items, k, queries, id_col="item_id", vec_col="scaled")
    asked = items.select(F.col("item_id").alias("query_id"), F.col("path").alias("query_path"))
    return (
        nearest.join(asked, "query_id")
        .join(items.select("item_id", "oid", "path"), "item_id")
        .join(D.document_tags(docs), "oid")
        .select("query_path", "rank", "path", "distance", "title", "artist", "album", "genre")
    )
