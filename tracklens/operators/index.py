"""An approximate angular index: random-hyperplane signatures (Charikar, 2002).

Each of ``n_tables`` hash tables (the counterpart of a tree in a forest index) draws
``n_bits`` random hyperplanes from the seed; an item's bucket in a table is the
bit pattern of the signs of its dot products with them, so items with equal
vectors share every bucket. The index is a plain table (table_no, id, bucket),
saved with a one-row parameter table beside it.

Search: every (table, bucket) group is scored with NumPy cells. A query can also look
into the buckets next to its own, those across the hyperplanes it lies closest to
(multi-probe search: Lv et al., 2007). So buckets can stay small however many items there
are, and a query scores a bounded number of them in each. Its own buckets come first; from
the others, only items at least as near as the k-th found there are passed on. The bucket-size
table has at most ``n_tables * 2**n_bits`` rows, so it is broadcast; a bucket larger
than a block is split into sub-blocks on both sides, so no task holds more
than two blocks of a hot bucket. Pairs met in several tables are merged, and any
query left with fewer than k candidates is answered by exact search.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.operators import neighbours as N
from tracklens.sources import versions

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("table_no", T.IntegerType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("bucket", T.LongType(), True),
    ]
)

PARAMS_SCHEMA = "n_tables int, n_bits int, seed long, dim int, n_items long, recall double, vectors long, probes int"


MAX_BITS = 32
#: Hyperplanes that probing may cross: the closest ones to the query.
PROBED_PLANES = 6
MAX_PROBES = 1 << PROBED_PLANES


def hyperplanes(n_tables: int, n_bits: int, dim: int, seed: int) -> np.ndarray:
    """(n_tables, n_bits, dim) planes. The planes of fewer bits are a prefix of those
    of more bits, so bucket widths can be compared on one draw."""
    if n_bits > MAX_BITS:
        raise ValueError(f"at most {MAX_BITS} bits per table")
    return np.random.default_rng(seed).standard_normal((n_tables, MAX_BITS, dim))[:, :n_bits, :]


def projections(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(m, n_tables, n_bits) dot products, summed in a fixed order per row, so a vector
    gets the same ones whatever batch it arrives in."""
    m, d = vectors.shape
    t, b, _ = planes.shape
    flat = planes.reshape(t * b, d)
    acc = np.zeros((m, t * b))
    for j in range(d):
        acc += np.multiply.outer(vectors[:, j], flat[:, j])
    return acc.reshape(m, t, b)


def _bucket_numbers(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.int64) << np.arange(bits.shape[-1], dtype=np.int64)).sum(axis=-1)


def probed_buckets(projected: np.ndarray, probes: int) -> np.ndarray:
    """(m, n_tables, probes) bucket numbers to look into, the vector's own first.

    A bucket costs the sum of squared distances to the planes between it and the vector;
    the cheapest ones are taken, -1 fills up where there are fewer.
    """
    own = _bucket_numbers(projected >= 0)
    near = np.argsort(np.abs(projected), axis=-1, kind="stable")[..., :PROBED_PLANES]
    crossed = (np.arange(1 << near.shape[-1])[:, None] >> np.arange(near.shape[-1])) & 1
    cost = np.take_along_axis(projected, near, axis=-1) ** 2 @ crossed.T
    best = np.argsort(cost, axis=-1, kind="stable")[..., :probes]
    flips = (crossed[best] * (np.int64(1) << near.astype(np.int64))[..., None, :]).sum(axis=-1)
    found = own[..., None] ^ flips
    return np.pad(found, [(0, 0), (0, 0), (0, probes - found.shape[-1])], constant_values=-1)


def recall_by_layout(
    q_vecs: np.ndarray, x_vecs: np.ndarray, planes: np.ndarray, probes: tuple[int, ...] = (1,)
) -> dict[tuple[int, int], float]:
    """For (query, true neighbour) pairs, the share that meets in at least one table, for
    each number of bits up to the planes' and of probes. A true top-k neighbour in a bucket
    that its query looks into is always returned, so this is the recall of indexed search."""
    pq, px = projections(q_vecs, planes), projections(x_vecs, planes)
    out = {}
    for b in range(1, planes.shape[1] + 1):
        looked = probed_buckets(pq[:, :, :b], max(probes))
        meets = (looked == _bucket_numbers(px[:, :, :b] >= 0)[..., None]).any(axis=1)
        for p in probes:
            out[b, p] = float(meets[:, :p].any(axis=1).mean()) if len(meets) else 1.0
    return out


def signatures(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(m, n_tables) bucket numbers."""
    return _bucket_numbers(projections(vectors, planes) >= 0)


def build_index(items: DataFrame, n_tables: int, n_bits: int, seed: int, dim: int) -> DataFrame:
    """(table_no, item_id, bucket) for every item in every table.

    ``items`` has (item_id long, ivec array<double>).
    """
    planes = hyperplanes(n_tables, n_bits, dim, seed)
    bc = items.sparkSession.sparkContext.broadcast(planes)

    def run(batches):
        p = bc.value
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            ids = batch.column("item_id").to_numpy(zero_copy_only=False).astype(np.int64)
            vecs = N._matrix(batch.column("ivec"), m)
            buckets = signatures(vecs, p)
            tables = np.tile(np.arange(p.shape[0], dtype=np.int32), m)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tables), pa.array(np.repeat(ids, p.shape[0])), pa.array(buckets.ravel())],
                names=["table_no", "item_id", "bucket"],
            )

    return items.mapInArrow(run, INDEX_SCHEMA)


def save_index(index: DataFrame, params: dict, path: str) -> None:
    """Save the index and its parameter row as a new version under ``path``; the
    parameter row is written last, so a version counts once both are there."""
    spark = index.sparkSession
    v = max(versions.next_version(spark, f"{path}/index"), versions.next_version(spark, f"{path}/params"))
    index.write.mode("errorifexists").parquet(f"{path}/index/v={v}")
    spark.createDataFrame([params], PARAMS_SCHEMA).write.mode("errorifexists").parquet(f"{path}/params/v={v}")


def _saved_version(spark: SparkSession, path: str) -> int | None:
    done = set(versions.committed_versions(spark, f"{path}/index"))
    both = [v for v in versions.committed_versions(spark, f"{path}/params") if v in done]
    return both[-1] if both else None


def load_params(spark: SparkSession, path: str) -> dict | None:
    v = _saved_version(spark, path)
    if v is None:
        return None
    row = spark.read.parquet(f"{path}/params/v={v}").first()
    return None if row is None else row.asDict()


def load_index(spark: SparkSession, path: str) -> DataFrame:
    v = _saved_version(spark, path)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index/v={v}").select("table_no", "item_id", "bucket")


def vectors_fingerprint(items: DataFrame) -> int:
    """A number that changes with any item's id or vector, whatever the order of rows."""
    total = items.agg(F.sum(F.xxhash64("item_id", F.col("ivec").cast("array<double>")).cast("decimal(38,0)"))).first()[0]
    return int(total or 0) % 2**62


def covers_exactly(index: DataFrame, items: DataFrame) -> bool:
    """True when every table of the index holds exactly the current item ids."""
    ids = items.select("item_id")
    per_table = index.groupBy("table_no").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("d"))
    n_items = ids.count()
    shape = per_table.agg(F.min("n"), F.max("n"), F.min("d"), F.count(F.lit(1))).first()
    if shape[3] == 0 or shape[0] != n_items or shape[1] != n_items or shape[2] != n_items:
        return False
    missing = ids.join(index.where(F.col("table_no") == 0).select("item_id"), "item_id", "left_anti").limit(1).count()
    return missing == 0


# ---------------------------------------------------------------- search


def _probing(queries: DataFrame, params: dict) -> DataFrame:
    """(table_no, bucket, query_id, qvec, bound) for every bucket besides its own that each of
    ``queries (item_id, ivec, bound)`` looks into."""
    planes = hyperplanes(params["n_tables"], params["n_bits"], params["dim"], params["seed"])
    bc = queries.sparkSession.sparkContext.broadcast(planes)
    kind = queries.schema["ivec"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                looked = probed_buckets(projections(N._matrix(part.column("ivec"), part.num_rows), bc.value), params["probes"])[..., 1:]
                row, table, nth = np.nonzero(looked >= 0)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table.astype(np.int32)), pa.array(looked[row, table, nth]),
                     part.column("item_id").take(at), part.column("ivec").take(at), part.column("bound").take(at)],
                    names=["table_no", "bucket", "query_id", "qvec", "bound"],
                )

    return queries.select("item_id", "ivec", "bound").mapInArrow(run, f"table_no int, bucket long, query_id long, qvec {kind}, bound double")


def _cells(
    index: DataFrame, items: DataFrame, query_ids: DataFrame | None, cell_rows: int | None, k: int,
    params: dict | None = None, bounds: DataFrame | None = None, max_broadcast_buckets: int = 2_000_000,
):
    """Candidates from the queries' own buckets or, with ``bounds (query_id, bound)``, those within
    these distances from the other buckets that queries look into."""
    if not cell_rows:
        first = items.select(F.size("ivec")).first()
        cell_rows = N.rows_per_block(first[0] if first else 1)
    members = index.join(items, "item_id")
    sizes = index.groupBy("table_no", "bucket").agg(F.count(F.lit(1)).alias("_size"))
    split = sizes.select(
        "table_no", "bucket", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(cell_rows))).cast("int").alias("_s")
    )
    # At most n_tables * min(2**n_bits, items) rows: broadcast when that is small,
    # as it is for the widths the index chooses itself; a plain join otherwise.
    if split.count() <= max_broadcast_buckets:
        split = F.broadcast(split)
    members = members.join(split, ["table_no", "bucket"])
    if bounds is not None:
        asking = items if query_ids is None else items.join(query_ids, items["item_id"] == query_ids["query_id"], "left_semi")
        asking = asking.join(bounds.withColumnRenamed("query_id", "item_id"), "item_id", "left").na.fill(float("inf"), ["bound"])
        q = _probing(asking, params).join(split, ["table_no", "bucket"])
    else:
        q = members if query_ids is None else members.join(query_ids, members["item_id"] == query_ids["query_id"], "left_semi")
        q = q.withColumnsRenamed({"item_id": "query_id", "ivec": "qvec"}).withColumn("bound", F.lit(float("inf")))
    # Fresh aliases keep the two sides of this self-cogroup distinct.
    left = q.select(
        F.col("table_no").alias("table_no"), F.col("bucket").alias("bucket"),
        F.pmod(F.xxhash64("query_id"), F.col("_s")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("ib"),
        F.col("query_id").alias("query_id"), F.col("qvec").alias("qvec"), F.col("bound").alias("bound"),
    )
    right = members.select(
        F.col("table_no").alias("table_no"), F.col("bucket").alias("bucket"),
        F.pmod(F.xxhash64("item_id"), F.col("_s")).cast("int").alias("ib"),
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("qb"),
        "item_id", "ivec",
    )
    keys = ["table_no", "bucket", "qb", "ib"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(N._cell_udf(k), N.CANDIDATE_SCHEMA)


def indexed_neighbours(
    items: DataFrame,
    index: DataFrame,
    k: int = 5,
    query_ids: DataFrame | None = None,
    cell_rows: int | None = None,
    params: dict | None = None,
) -> DataFrame:
    """Top-k by angular distance among the candidates the index proposes.

    ``items``: (item_id, ivec). ``query_ids``: None for every item, or (query_id).
    A bucket of more than ``cell_rows`` (by default what a task can hold) is split.
    ``params`` are those of the index; without them queries look into their own buckets only.
    Returns (query_id, rank, item_id, distance).
    """

    def best(candidates: DataFrame) -> DataFrame:
        merged = candidates.groupBy("query_id", "item_id").agg(F.min("distance").alias("distance"))
        return N.rank_candidates(merged, k).checkpoint()

    top = best(_cells(index, items, query_ids, cell_rows, k))
    if params and params.get("probes", 1) > 1:
        bounds = top.where(F.col("rank") == k).select("query_id", F.col("distance").alias("bound"))
        top = best(top.drop("rank").unionByName(_cells(index, items, query_ids, cell_rows, k, params, bounds)))
    n_items = items.count()
    want = min(k, max(0, n_items - 1))
    queries = items.select(F.col("item_id").alias("query_id"))
    if query_ids is not None:
        queries = queries.join(query_ids, "query_id", "left_semi")
    got = top.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    # ``top`` is checkpointed, so this small set is cheap to recompute.
    short = queries.join(got, "query_id", "left").where(F.coalesce(F.col("_n"), F.lit(0)) < want).select("query_id")
    if short.isEmpty():
        return top
    exact = N.exact_neighbours(
        items.withColumnRenamed("item_id", "id").withColumnRenamed("ivec", "vec"), k, short, id_col="id", vec_col="vec"
    )
    return top.join(short, "query_id", "left_anti").unionByName(exact)


def recall_at_k(approx: DataFrame, exact: DataFrame, k: int = 5) -> float:
    """Mean over queries of |approximate ids and exact top k in common| / k."""
    a = approx.select("query_id", "item_id")
    e = exact.select("query_id", "item_id")
    hits = e.join(a, ["query_id", "item_id"]).groupBy("query_id").agg(F.count(F.lit(1)).alias("_h"))
    per_query = e.select("query_id").distinct().join(hits, "query_id", "left")
    row = per_query.agg(F.avg(F.coalesce(F.col("_h"), F.lit(0)) / F.lit(float(k)))).first()
    return float(row[0]) if row[0] is not None else 1.0


def sample_queries(items: DataFrame, n: int, seed: int) -> DataFrame:
    """A deterministic sample of about ``n`` query ids, for estimating recall."""
    total = items.count()
    if total == 0:
        return items.select(F.col("item_id").alias("query_id"))
    frac = min(1.0, n / total)
    h = F.pmod(F.xxhash64("item_id", F.lit(seed)), F.lit(1 << 53))
    return items.where(h < F.lit(int(frac * (1 << 53)))).select(F.col("item_id").alias("query_id"))


def default_bits(n_items: int, bucket_rows: int = 64) -> int:
    """The bits that give buckets of about ``bucket_rows`` items."""
    return int(min(MAX_BITS, max(1, round(math.log2(max(2, n_items / bucket_rows))))))
