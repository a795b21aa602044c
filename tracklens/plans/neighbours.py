"""Neighbour-index jobs: building, saving and reusing an angular index over track
vectors or a given embedding table, and the neighbour tables it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import index as IX
from tracklens.operators import neighbours as N
from tracklens.plans.recommend import load_track_vectors
from tracklens.plans.sql import angular_sql
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import read_table
from tracklens.sources.versions import write_version

DEFAULT_TABLES = 20
DEFAULT_SEED = 20240101
TARGET_RECALL = 0.95
RECALL_SAMPLE = 256
PROBES = (1, 2, 4, 8, 16, 32, IX.MAX_PROBES)


def _items(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("long").alias("item_id"),
        N.vectors(df, vec_col).alias("ivec"),
    ).where(F.col("ivec").isNotNull())


def measured_recall(items: DataFrame, index: DataFrame, params: dict, k: int, sample: int = RECALL_SAMPLE) -> float:
    """recall@k of indexed search against exact search on a sample of queries."""
    queries = IX.sample_queries(items, sample, params["seed"]).checkpoint()
    approx = IX.indexed_neighbours(items, index, k, queries, params=params)
    exact = N.exact_neighbours(
        items.withColumnRenamed("item_id", "id").withColumnRenamed("ivec", "vec"), k, queries, id_col="id", vec_col="vec"
    )
    return IX.recall_at_k(approx, exact, k)


def choose_layout(items: DataFrame, n_tables: int, seed: int, dim: int, k: int, target_recall: float,
                  sample: int = RECALL_SAMPLE) -> tuple[int, int, float]:
    """(bits, probes, recall): of the layouts whose recall@k on sampled queries reaches the
    target, the one that scores the fewest pairs; judged from one exact search of the
    sample and the buckets of its pairs. A bucket holds about 2**-bits of the items."""
    n_items = items.count()
    top = IX.default_bits(n_items, bucket_rows=16)
    queries = IX.sample_queries(items, sample, seed).checkpoint()
    exact = N.exact_neighbours(
        items.withColumnRenamed("item_id", "id").withColumnRenamed("ivec", "vec"), k, queries, id_col="id", vec_col="vec"
    )
    # The sample and its neighbours: at most sample * (k + 1) vectors.
    pairs = (
        exact.join(items.select(F.col("item_id").alias("query_id"), F.col("ivec").alias("qv")), "query_id")
        .join(items, "item_id")
        .select("qv", "ivec")
        .toArrow()
    )
    planes = IX.hyperplanes(n_tables, top, dim, seed)
    if pairs.num_rows == 0:
        return top, 1, 1.0
    q = N._matrix(pairs.column("qv"), pairs.num_rows)
    x = N._matrix(pairs.column("ivec"), pairs.num_rows)
    recalls = IX.recall_by_layout(q, x, planes, PROBES)
    good = [(probes / 2.0**bits, probes, bits) for (bits, probes), recall in recalls.items() if recall >= target_recall]
    bits, probes = min(good)[:0:-1] if good else max(recalls, key=recalls.get)
    recall = recalls[bits, probes]
    return bits, probes, recall


def build_tuned_index(
    items: DataFrame,
    n_tables: int = DEFAULT_TABLES,
    n_bits: int | None = None,
    seed: int = DEFAULT_SEED,
    k: int = 5,
    target_recall: float = TARGET_RECALL,
) -> tuple[DataFrame, dict]:
    """Build an index; with ``n_bits`` None, the layout that reaches ``target_recall`` on
    sampled queries for the fewest scored pairs. The recall is measured either way."""
    first = items.select(F.size("ivec").alias("d")).first()
    dim = int(first["d"]) if first else 0
    n_items = items.count()
    bits, probes, recall = (n_bits, 1, None) if n_bits else choose_layout(items, n_tables, seed, dim, k, target_recall)
    index = IX.build_index(items, n_tables, bits, seed, dim).checkpoint()
    params = {"n_tables": n_tables, "n_bits": bits, "seed": seed, "dim": dim, "n_items": n_items, "recall": recall,
              "vectors": IX.vectors_fingerprint(items), "probes": probes}
    if recall is None:
        params["recall"] = measured_recall(items, index, params, k)
    return index, params


def load_or_build(
    items: DataFrame,
    path: str,
    n_tables: int = DEFAULT_TABLES,
    n_bits: int | None = None,
    seed: int = DEFAULT_SEED,
    k: int = 5,
    same_vectors: bool = True,
) -> tuple[DataFrame, dict, bool]:
    """(index, parameters, reused): the saved index when its parameters equal the
    request and it covers exactly the current items, otherwise a new one, saved.
    Unless ``same_vectors`` is off, the items' vectors must be unchanged too."""
    spark = items.sparkSession
    saved = IX.load_params(spark, path)
    if saved is not None:
        first = items.select(F.size("ivec").alias("d")).first()
        dim = int(first["d"]) if first else 0
        same = (
            saved["n_tables"] == n_tables
            and saved["seed"] == seed
            and saved["dim"] == dim
            and (n_bits is None or saved["n_bits"] == n_bits)
            and (not same_vectors or saved.get("vectors") == IX.vectors_fingerprint(items))
        )
        if same:
            index = IX.load_index(spark, path)
            if IX.covers_exactly(index, items):
                return index, saved, True
    index, params = build_tuned_index(items, n_tables, n_bits, seed, k)
    IX.save_index(index, params, path)
    return IX.load_index(spark, path), params, False


# ---------------------------------------------------------------- tracks


def _track_items(spark: SparkSession, root: str) -> DataFrame:
    # A projection of the checkpointed track vectors: cheap to recompute.
    return _items(load_track_vectors(spark, root), "track_id", "vector")


def build_track_index(
    spark: SparkSession, root: str, n_tables: int = DEFAULT_TABLES, n_bits: int | None = None,
    seed: int = DEFAULT_SEED, path: str | None = None,
) -> DataFrame:
    """Build and save an angular index over all track vectors."""
    prepare(spark)
    items = _track_items(spark, root)
    index, params = build_tuned_index(items, n_tables, n_bits, seed)
    path = path or work_dir(spark, "track_index")
    IX.save_index(index, params, path)
    return IX.load_index(spark, path).select("table_no", F.col("item_id").alias("track_id"), "bucket")


def load_or_build_index(
    spark: SparkSession, root: str, n_tables: int = DEFAULT_TABLES, n_bits: int | None = None,
    seed: int = DEFAULT_SEED, path: str | None = None,
) -> DataFrame:
    """The saved track index when it still fits the track vectors, else a new one."""
    prepare(spark)
    items = _track_items(spark, root)
    path = path or work_dir(spark, "track_index", fresh=False)
    index, _params, _reused = load_or_build(items, path, n_tables, n_bits, seed, same_vectors=False)
    return index.select("table_no", F.col("item_id").alias("track_id"), "bucket")


def similar_tracks_indexed(
    spark: SparkSession, root: str, k: int = 5, n_tables: int = DEFAULT_TABLES, n_bits: int | None = None,
    seed: int = DEFAULT_SEED, index_path: str | None = None, out: str | None = None,
) -> DataFrame:
    """Top-k similar tracks of every track through the index, written as the
    neighbour table that serving reads, with a one-row report of the index and
    its recall@k against exact search beside it (``<out>_report``)."""
    prepare(spark)
    items = _track_items(spark, root)
    index_path = index_path or work_dir(spark, "track_index", fresh=False)
    index, params, reused = load_or_build(items, index_path, n_tables, n_bits, seed, k)
    nb = IX.indexed_neighbours(items, index, k, params=params)
    out = out or work_dir(spark, "track_neighbours")
    table = nb.select("query_id", "rank", F.col("item_id").alias("track_id"), "distance")
    path = write_version(table, out)
    write_version(recall_report(spark, params, reused), out.rstrip("/") + "_report")
    return spark.read.parquet(path)


REPORT_SCHEMA = "n_items long, n_tables int, n_bits int, seed long, recall_at_k double, index_reused boolean"


def recall_report(spark: SparkSession, params: dict, reused: bool) -> DataFrame:
    """One row: the index used and its recall@k against exact search, measured on
    sampled queries when it was built."""
    return spark.createDataFrame(
        [(int(params["n_items"]), int(params["n_tables"]), int(params["n_bits"]), int(params["seed"]),
          float(params["recall"]), bool(reused))],
        REPORT_SCHEMA,
    )


# ---------------------------------------------------------------- embeddings


def _embedding_items(spark: SparkSession, root: str) -> DataFrame:
    # A pruned scan and a cast: cheap to repeat for each pass.
    return _items(read_table(spark, root, "embeddings"), "vec_id", "embedding")


def similar_embeddings_exact(spark: SparkSession, root: str, query_ids=None, k: int = 5) -> DataFrame:
    """Exact top-k nearest items of a given embedding table by angular distance."""
    prepare(spark)
    items = _embedding_items(spark, root)
    nb = N.exact_neighbours(items, k, query_ids, id_col="item_id", vec_col="ivec")
    return nb.select("query_id", "rank", F.col("item_id").alias("vec_id"), "distance")


SIMILAR_EMBEDDINGS_EXACT_SQL = f"""
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
pairs AS (
    SELECT a.vec_id AS query_id, b.vec_id, {angular_sql('a.v', 'b.v')} AS distance
    FROM e a JOIN e b ON a.vec_id <> b.vec_id
),
ranked AS (
    SELECT query_id, vec_id, distance,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank
    FROM pairs
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM ranked WHERE rank <= 5
"""


def similar_embeddings_indexed(
    spark: SparkSession, root: str, k: int = 5, n_tables: int = DEFAULT_TABLES, n_bits: int | None = None,
    seed: int = DEFAULT_SEED, index_path: str | None = None,
) -> DataFrame:
    """Top-k nearest items of every embedding through a saved, reusable index; the
    index and its recall@k against exact search are reported in
    ``<index_path>_report``."""
    prepare(spark)
    items = _embedding_items(spark, root)
    index_path = index_path or work_dir(spark, "embedding_index", fresh=False)
    index, params, reused = load_or_build(items, index_path, n_tables, n_bits, seed, k)
    write_version(recall_report(spark, params, reused), index_path.rstrip("/") + "_report")
    nb = IX.indexed_neighbours(items, index, k, params=params)
    return nb.select("query_id", "rank", F.col("item_id").alias("vec_id"), "distance")


def index_report(spark: SparkSession, path: str) -> dict | None:
    """The saved parameters of an index, with its measured recall@k."""
    return IX.load_params(spark, path)
