"""Model jobs: training the embedding network, its loss, the grid search, the
forward pass, and the end-to-end train-embed-index-recommend job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.metadata import tags_struct
from tracklens.operators import documents as D
from tracklens.operators import index as IX
from tracklens.operators import model as M
from tracklens.operators.numbering import number_rows
from tracklens.plans.neighbours import DEFAULT_SEED, DEFAULT_TABLES, load_or_build
from tracklens.session import prepare, work_dir
from tracklens.sources.versions import write_version
from tracklens.sources.tables import read_table

LEARNING_RATES = (0.001, 0.01, 0.1)
BATCH_SIZES = (10, 20, 50)
GRID = [(lr, bs) for lr in LEARNING_RATES for bs in BATCH_SIZES]
GRID_SCHEMA = "lr double, batch_size int, loss double, chosen boolean"


def scaled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(oid, scaled) of every document with a full vector, checkpointed: training
    reads it once per epoch."""
    docs = read_table(spark, root, "feature_docs")
    return D.scale_unit_variance(D.feature_vectors(docs)).select("oid", "scaled").checkpoint()


def train_model(
    vectors: DataFrame, lr: float = 0.001, batch_size: int = 10, epochs: int = 10, seed: int = 0,
    rows_per_shard: int = 100_000,
):
    return M.train_settings(vectors, [(lr, batch_size)], [seed], epochs, rows_per_shard)[0]


def train_embedding_model(
    spark: SparkSession, root: str, lr: float = 0.001, batch_size: int = 10, epochs: int = 10, seed: int = 0,
    rows_per_shard: int = 100_000, out: str | None = None,
) -> DataFrame:
    """Train the 22-128-22 network on the scaled vectors; the weights are saved as a
    small long-form table (tensor, row, col, value) and returned."""
    prepare(spark)
    vectors = scaled_vectors(spark, root)
    flat = train_model(vectors, lr, batch_size, epochs, seed, rows_per_shard)
    out = out or work_dir(spark, "model_weights")
    return spark.read.parquet(write_version(M.weights_frame(spark, flat), out))


def _weights(spark: SparkSession, root: str, weights) -> tuple[DataFrame, object]:
    vectors = scaled_vectors(spark, root)
    if weights is None:
        flat = train_model(vectors)
    elif isinstance(weights, DataFrame):
        flat = M.weights_of(weights)
    else:
        flat = weights
    return vectors, flat


def reconstruction_loss(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """(n_vectors, loss) of a network over all scaled vectors; by default the
    network that train_embedding_model trains with its defaults."""
    prepare(spark)
    vectors, flat = _weights(spark, root, weights)
    n, loss = M.reconstruction_losses(vectors, {0: flat})[0]
    return spark.createDataFrame([(n, loss)], "n_vectors long, loss double")


def embed_tracks(spark: SparkSession, root: str, weights=None, out: str | None = None) -> DataFrame:
    """The embedding of every scaled vector, written as a table keyed by oid."""
    prepare(spark)
    vectors, flat = _weights(spark, root, weights)
    out = out or work_dir(spark, "embeddings")
    return spark.read.parquet(write_version(M.embed(vectors, flat), out))


def run_grid(vectors: DataFrame, grid=GRID, epochs: int = 10, seed: int = 0, rows_per_shard: int = 100_000):
    """Train every setting in the same passes; returns (rows, chosen weights).

    Each setting has its own seed; the chosen one has the lowest full-data loss,
    ties to the smaller lr, then the smaller batch size."""
    seeds = [seed + i for i in range(len(grid))]
    models = M.train_settings(vectors, list(grid), seeds, epochs, rows_per_shard)
    losses = M.reconstruction_losses(vectors, models)
    order = sorted(range(len(grid)), key=lambda i: (
        float("inf") if losses[i][1] is None or losses[i][1] != losses[i][1] else losses[i][1], grid[i][0], grid[i][1]
    ))
    best = order[0]
    rows = [(float(lr), int(bs), losses[i][1], i == best) for i, (lr, bs) in enumerate(grid)]
    return rows, models[best]


def grid_search(
    spark: SparkSession, root: str, grid=GRID, epochs: int = 10, seed: int = 0, out: str | None = None,
) -> DataFrame:
    """Loss of a fresh network for each (lr, batch size); the lowest is chosen and
    its weights saved beside the grid table."""
    prepare(spark)
    vectors = scaled_vectors(spark, root)
    rows, best = run_grid(vectors, grid, epochs, seed)
    out = out or work_dir(spark, "grid_search")
    grid_path = write_version(spark.createDataFrame(rows, GRID_SCHEMA), f"{out}/grid")
    write_version(M.weights_frame(spark, best), f"{out}/weights")
    return spark.read.parquet(grid_path)


def train_and_recommend(
    spark: SparkSession, root: str, query_oids=None, k: int = 5, grid=GRID, epochs: int = 10, seed: int = 0,
    n_tables: int = DEFAULT_TABLES, index_seed: int = DEFAULT_SEED, out: str | None = None,
) -> DataFrame:
    """Train over the grid, embed every document, index the embeddings and return
    each query document's k nearest documents with their own tags.

    Writes new versions under ``out``: the grid losses, the chosen weights and the
    embeddings; the index there is reused on a later run when its parameters and
    items match.
    """
    prepare(spark)
    out = out or work_dir(spark, "train_and_recommend", fresh=False)
    docs = read_table(spark, root, "feature_docs")
    vectors = scaled_vectors(spark, root)
    rows, best = run_grid(vectors, grid, epochs, seed)
    write_version(spark.createDataFrame(rows, GRID_SCHEMA), f"{out}/grid")
    write_version(M.weights_frame(spark, best), f"{out}/weights")
    emb = spark.read.parquet(write_version(M.embed(vectors, best), f"{out}/embeddings"))
    # Index items need long ids: documents are numbered densely in oid order.
    ids = number_rows(emb.select("oid"), ["oid"], out="item_id").checkpoint()
    items = emb.join(ids, "oid").select(
        "item_id", F.transform("embedding", lambda v: v.cast("double")).alias("ivec")
    ).checkpoint()
    index, params, _reused = load_or_build(items, f"{out}/index", n_tables, None, index_seed, k)
    queries = None
    if query_oids is not None:
        wanted = spark.createDataFrame([(o,) for o in query_oids], "oid string")
        queries = wanted.join(ids, "oid").select(F.col("item_id").alias("query_id"))
    nb = IX.indexed_neighbours(items, index, k, queries, params=params)
    q_ids = ids.select(F.col("item_id").alias("query_id"), F.col("oid").alias("query_oid"))
    n_ids = ids.select("item_id", "oid")
    tags = docs.select(F.col("_id.oid").alias("oid"), tags_struct("metadata").alias("_t"))
    return (
        nb.join(q_ids, "query_id")
        .join(n_ids, "item_id")
        .join(tags, "oid", "left")
        .select("query_oid", "rank", "oid", "distance", "_t.title", "_t.artist", "_t.album", "_t.genre")
    )
