"""Angular nearest-neighbour search.

``distance(a, b) = sqrt(max(0, 2 - 2 cos))``, with cosine 0 when either vector is all
zeros; ranking is by distance, then item id, and an item never ranks for itself.

Two exact strategies, chosen by a counted size:

* few queries: the query matrix (its size checked against ``max_broadcast_queries``)
  travels with the task closure into an Arrow map over the items; every partition
  keeps only its k best per query, and a group-limited window merges them.
* many queries: queries and items are hashed into blocks; every (query block, item
  block) cell is a cogroup scored with matrix products, emitting k rows per query. No
  pair is ever materialised as a row. Each vector is sent once for every block of the
  other side, so blocks are as large as a task can hold.

The indexed search (random-hyperplane signatures, one hash table per "tree") reuses
the cell scoring inside buckets; buckets larger than ``block_rows`` are split into
sub-blocks, so a hot bucket never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("item_id", T.LongType(), False),
        T.StructField("distance", T.DoubleType(), False),
    ]
)


#: More than rounding can change a distance by, even near 0.
NEAR_TIE = 1e-6
#: Distances that a task holds at once (8 MB).
DISTANCES = 1 << 20
#: Vectors in a block, and numbers in them, at most.
BLOCK_ROWS = 1 << 15
BLOCK_VALUES = 1 << 21


# ---------------------------------------------------------------- numpy kernels


def _matrix(list_array, n: int) -> np.ndarray:
    """(n, d) float64 matrix from an Arrow list column of equal-length lists."""
    if n == 0:
        return np.zeros((0, 0))
    arr = list_array.combine_chunks() if isinstance(list_array, pa.ChunkedArray) else list_array
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(n, -1)


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    safe = np.where(norms == 0, 1.0, norms)
    return m / safe[:, None], norms


def nearest(q_vecs: np.ndarray, x_unit: np.ndarray, k: int, left_out: Callable) -> tuple[np.ndarray, ...]:
    """The k items nearest each row of ``q_vecs`` by (distance, position), as three aligned
    arrays: row of the query, position of the item, distance.

    ``x_unit`` holds the items' unit vectors; all-zero ones stay zero, so their cosine is 0.
    ``left_out(start, stop)`` gives the (rows counted from ``start``, item positions) of pairs to
    leave out. Only ``DISTANCES`` pairs are held at once, however many queries and items there are.
    """
    q_unit, _ = _unit_rows(q_vecs)
    step = max(1, DISTANCES // len(x_unit))
    k = min(k, len(x_unit))
    found = []
    for start in range(0, len(q_unit), step):
        q = q_unit[start : start + step]
        minus_cos = -q @ x_unit.T
        minus_cos[left_out(start, start + len(q))] = np.inf
        kth = np.sqrt(np.maximum(0.0, 2.0 + 2.0 * np.partition(minus_cos, k - 1, axis=1)[:, k - 1]))
        # A matrix product may round equal vectors differently, so everything near
        # the cut is measured again, each pair summed in the same order.
        limit = (kth + NEAR_TIE) ** 2 / 2.0 - 1.0
        row, item = np.nonzero((minus_cos <= limit[:, None]) & np.isfinite(minus_cos))
        cos = [(x_unit[item[i : i + 8192]] * q[row[i : i + 8192]]).sum(axis=1) for i in range(0, len(row), 8192)]
        exact = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.concatenate([np.zeros(0), *cos])))
        order = np.lexsort([exact, row])  # stable, so positions stay in order
        row, item, exact = row[order], item[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + start, item[best], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def cell_top_k(q_ids, q_vecs, x_ids, x_vecs, k: int):
    """Top k items per query by (distance, item id), never the query's own id.

    Returns three aligned arrays (query ids, item ids, distances).
    """
    if len(q_ids) == 0 or len(x_ids) == 0:
        return np.array([], np.int64), np.array([], np.int64), np.array([], np.float64)
    order = np.argsort(x_ids, kind="stable")
    x_ids, (x_unit, _) = x_ids[order], _unit_rows(x_vecs[order])
    row, item, distance = nearest(q_vecs, x_unit, k, lambda i, j: np.nonzero(q_ids[i:j, None] == x_ids))
    return q_ids[row], x_ids[item], distance


def _candidates_table(qs, xs, ds) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(qs, pa.int64()),
            "item_id": pa.array(xs, pa.int64()),
            "distance": pa.array(ds, pa.float64()),
        }
    )


# ---------------------------------------------------------------- Spark plans


def vectors(df: DataFrame, vec_col: str) -> Column:
    """A vector column as doubles; floats stay as they are until they are scored, as double
    the bytes would be sent around."""
    if isinstance(df.schema[vec_col].dataType.elementType, T.FloatType):
        return F.col(vec_col)
    return F.transform(F.col(vec_col), lambda v: v.cast("double"))


def rows_per_block(dim: int) -> int:
    return max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(1, dim)))


def _block_count(rows: int, dim: int, block_rows: int | None) -> int:
    """Into how many blocks to deal vectors: a few even where one would hold them, to use many tasks."""
    if block_rows:
        return max(1, math.ceil(rows / block_rows))
    return max(1, math.ceil(rows / rows_per_block(dim)), min(8, math.ceil(rows / 4096)))


def _prepare(df: DataFrame, id_col: str, vec_col: str, id_name: str, vec_name: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("long").alias(id_name),
        vectors(df, vec_col).alias(vec_name),
    ).where(F.col(vec_name).isNotNull() & F.col(id_name).isNotNull())


def rank_candidates(candidates: DataFrame, k: int, query_col: str = "query_id", item_col: str = "item_id") -> DataFrame:
    """Keep ranks 1..k per query from (query, item, distance) candidates.

    The ``row_number() <= k`` filter is planned with a group limit, so each
    partition keeps at most k rows per query before the shuffle.
    """
    w = Window.partitionBy(query_col).orderBy(F.col("distance").asc(), F.col(item_col).asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(query_col, F.col("rank").cast("int").alias("rank"), item_col, "distance")
    )


def _broadcast_queries(queries: DataFrame):
    """Collect a query set whose size the caller has checked, as a broadcast."""
    q = queries.select("query_id", "qvec").toArrow()
    n = q.num_rows
    q_ids = q.column("query_id").to_numpy().astype(np.int64)
    q_vecs = _matrix(q.column("qvec"), n)
    return queries.sparkSession.sparkContext.broadcast((q_ids, q_vecs))


def _broadcast_exact(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Few queries: score every item partition against the whole query matrix."""
    bc = _broadcast_queries(queries)

    def score(batches):
        q_ids, q_vecs = bc.value
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            x_ids = batch.column("item_id").to_numpy(zero_copy_only=False).astype(np.int64)
            x_vecs = _matrix(batch.column("ivec"), m)
            qs, xs, ds = cell_top_k(q_ids, q_vecs, x_ids, x_vecs, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(qs, pa.int64()), pa.array(xs, pa.int64()), pa.array(ds, pa.float64())],
                names=["query_id", "item_id", "distance"],
            )

    return items.mapInArrow(score, CANDIDATE_SCHEMA)


def _cell_udf(k: int):
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        nq, nx = left.num_rows, right.num_rows
        if nq == 0 or nx == 0:
            return _candidates_table([], [], [])
        q_ids = left.column("query_id").to_numpy().astype(np.int64)
        x_ids = right.column("item_id").to_numpy().astype(np.int64)
        qs, xs, ds = cell_top_k(q_ids, _matrix(left.column("qvec"), nq), x_ids, _matrix(right.column("ivec"), nx), k)
        if "bound" in left.column_names:
            order = np.argsort(q_ids)
            bound = left.column("bound").to_numpy()[order[np.searchsorted(q_ids, qs, sorter=order)]]
            qs, xs, ds = qs[ds <= bound], xs[ds <= bound], ds[ds <= bound]
        return _candidates_table(qs, xs, ds)

    return score


def _block(key: str | Column, blocks: int) -> Column:
    """A key's block, as an integer like those in a sequence: the two sides of a cogroup meet
    only where their keys have the same type, as a long hashes to another partition."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _blocked_exact(items: DataFrame, queries: DataFrame, k: int, n_queries: int, block_rows: int | None) -> DataFrame:
    """Many queries: cogroup (query block, item block) cells."""
    n_items, dim = items.agg(F.count("*"), F.max(F.size("ivec"))).first()
    bi, bq = _block_count(n_items, dim or 1, block_rows), _block_count(n_queries, dim or 1, block_rows)
    q = queries.select(
        "query_id",
        "qvec",
        _block("query_id", bq).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bi - 1))).alias("ib"),
    )
    x = items.select(
        "item_id",
        "ivec",
        _block("item_id", bi).alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"),
    )
    return q.groupBy("qb", "ib").cogroup(x.groupBy("qb", "ib")).applyInArrow(_cell_udf(k), CANDIDATE_SCHEMA)


def exact_neighbours(
    items: DataFrame,
    k: int = 5,
    query_ids=None,
    *,
    id_col: str = "track_id",
    vec_col: str = "vector",
    max_broadcast_queries: int = 20000,
    block_rows: int | None = None,
) -> DataFrame:
    """Exact top-k neighbours of every query among all items.

    ``query_ids``: None for every item, a Python list, or a one-column DataFrame.
    Returns (query_id, rank, item_id, distance).
    """
    x = _prepare(items, id_col, vec_col, "item_id", "ivec")
    spark = items.sparkSession
    if query_ids is None:
        q = x.select(F.col("item_id").alias("query_id"), F.col("ivec").alias("qvec"))
    else:
        if isinstance(query_ids, DataFrame):
            wanted = query_ids.select(F.col(query_ids.columns[0]).cast("long").alias("query_id"))
        else:
            wanted = spark.createDataFrame([(int(v),) for v in query_ids], "query_id long")
        q = wanted.distinct().join(
            x.select(F.col("item_id").alias("query_id"), F.col("ivec").alias("qvec")), "query_id"
        )
    n_queries = q.count()
    if n_queries == 0:
        return spark.createDataFrame([], "query_id long, rank int, item_id long, distance double")
    if n_queries <= max_broadcast_queries:
        candidates = _broadcast_exact(x, q, k)
    else:
        candidates = _blocked_exact(x, q, k, n_queries, block_rows)
    return rank_candidates(candidates, k)


def exact_neighbours_of_vectors(
    targets: DataFrame,
    items: DataFrame,
    k: int = 5,
    *,
    target_id: str,
    target_vec: str,
    item_id: str,
    item_vec: str,
    exclude: DataFrame | None = None,
    block_rows: int = 4096,
    max_broadcast_queries: int = 20000,
    max_broadcast_excluded: int = 5_000_000,
) -> DataFrame:
    """Top-k items nearest each target vector (targets are not items).

    ``exclude`` holds (query_id, item_id) pairs that must not be returned. They travel with
    their target and are masked where it is scored, so a target with very many of them
    still brings back k rows from each block of items.
    Returns (query_id, rank, item_id, distance).
    """
    x = _prepare(items, item_id, item_vec, "item_id", "ivec")
    q = _prepare(targets, target_id, target_vec, "query_id", "qvec")
    none = F.array().cast("array<bigint>")
    if exclude is not None:
        left_out = exclude.groupBy("query_id").agg(F.collect_set(F.col("item_id").cast("long")).alias("left_out"))
        q = q.join(left_out, "query_id", "left").withColumn("left_out", F.coalesce("left_out", none))
    else:
        q = q.withColumn("left_out", none)
    q = q.checkpoint()
    n_queries, n_excluded = q.agg(F.count("*"), F.coalesce(F.sum(F.size("left_out")), F.lit(0))).first()
    spark = items.sparkSession
    if n_queries == 0:
        return spark.createDataFrame([], "query_id long, rank int, item_id long, distance double")
    if n_queries <= max_broadcast_queries and n_excluded <= max_broadcast_excluded:
        candidates = _broadcast_exact_targets(x, q, k)
    else:
        candidates = _blocked_targets(x, q, x.count(), n_queries, block_rows, k)
    return rank_candidates(candidates, k)


def _target_top_k(queries: pa.Table | pa.RecordBatch, x_ids: np.ndarray, x_vecs: np.ndarray, k: int) -> Iterator[tuple]:
    """The k nearest items of the rows of ``queries (query_id, qvec, left_out)``, without
    those left out, a part of the queries at a time; targets are not items, so there is no
    self-exclusion."""
    order = np.argsort(x_ids, kind="stable")
    x_ids, x_unit = x_ids[order], _unit_rows(x_vecs[order])[0]
    for part in (queries.slice(i, 1024) for i in range(0, queries.num_rows, 1024)):
        left_out = part.column("left_out")
        left_out = left_out.combine_chunks() if isinstance(left_out, pa.ChunkedArray) else left_out
        row, item = pc.list_parent_indices(left_out).to_numpy(), left_out.flatten().to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(x_ids, item), len(x_ids) - 1)
        here = x_ids[at] == item
        row, at = row[here], at[here]

        def hidden(start, stop):
            i, j = np.searchsorted(row, [start, stop])
            return row[i:j] - start, at[i:j]

        found, item, distance = nearest(_matrix(part.column("qvec"), part.num_rows), x_unit, k, hidden)
        yield part.column("query_id").to_numpy().astype(np.int64)[found], x_ids[item], distance


def _broadcast_exact_targets(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    bc = items.sparkSession.sparkContext.broadcast(queries.select("query_id", "qvec", "left_out").toArrow())

    def score(batches):
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            x_ids = batch.column("item_id").to_numpy(zero_copy_only=False).astype(np.int64)
            x_vecs = _matrix(batch.column("ivec"), m)
            for qs, xs, ds in _target_top_k(bc.value, x_ids, x_vecs, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qs, pa.int64()), pa.array(xs, pa.int64()), pa.array(ds, pa.float64())],
                    names=["query_id", "item_id", "distance"],
                )

    return items.mapInArrow(score, CANDIDATE_SCHEMA)


def _blocked_targets(items, queries, n_items, n_queries, block_rows, k):
    bi = max(1, math.ceil(n_items / block_rows))
    bq = max(1, math.ceil(n_queries / block_rows))
    q = queries.select(
        "query_id", "qvec", "left_out",
        _block("query_id", bq).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bi - 1))).alias("ib"),
    )
    # Each block of items gets only the exclusions that lie in it.
    q = q.withColumn("left_out", F.filter("left_out", lambda i: _block(i, bi) == F.col("ib")))
    x = items.select(
        "item_id", "ivec",
        _block("item_id", bi).alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"),
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return _candidates_table([], [], [])
        x_ids = right.column("item_id").to_numpy().astype(np.int64)
        found = _target_top_k(left, x_ids, _matrix(right.column("ivec"), right.num_rows), k)
        return pa.concat_tables(_candidates_table(*part) for part in found)

    return q.groupBy("qb", "ib").cogroup(x.groupBy("qb", "ib")).applyInArrow(score, CANDIDATE_SCHEMA)
