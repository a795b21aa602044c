"""The 22-128-22 embedding network: training, loss, forward pass.

``out = W2 relu(W1 x + b1) + b2`` is trained to reproduce its input with minibatch
Adam. Training is distributed by model averaging (Zinkevich et al., 2010; McMahan
et al., 2017): vectors are assigned to shards by a seeded hash of their id, and in
every epoch each shard takes Adam steps over its vectors in a seeded shuffled
order, starting from the averaged weights; the new weights are the row-weighted
mean over shards. One task per shard trains every grid setting on one copy of
the shard's vectors. Each shard's Adam moments live in a table that is cogrouped
with its vectors, so only the averaged weights pass through the driver. The shard
count follows from the number of vectors and ``rows_per_shard``, never from the
cluster layout, so the result does not depend on partitioning; with one shard
this is exactly sequential minibatch Adam. Every grid setting trains in the same
passes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IN, HIDDEN, OUT = 22, 128, 22
SHAPES = {"w1": (HIDDEN, IN), "b1": (HIDDEN,), "w2": (OUT, HIDDEN), "b2": (OUT,)}
ORDER = ("w1", "b1", "w2", "b2")
N_PARAMS = sum(int(np.prod(s)) for s in SHAPES.values())
BETAS = (0.9, 0.999)
EPS = 1e-8


# ---------------------------------------------------------------- NumPy network


def init_params(seed: int) -> np.ndarray:
    """Weights and biases uniform in +-1/sqrt(fan_in), flattened in w1, b1, w2, b2 order."""
    rng = np.random.default_rng(seed)
    parts = []
    for name in ORDER:
        fan_in = IN if name in ("w1", "b1") else HIDDEN
        bound = 1.0 / math.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=SHAPES[name]).ravel())
    return np.concatenate(parts)


def unpack(flat: np.ndarray) -> dict:
    out, pos = {}, 0
    for name in ORDER:
        size = int(np.prod(SHAPES[name]))
        out[name] = flat[pos : pos + size].reshape(SHAPES[name])
        pos += size
    return out


def forward(params: dict, x: np.ndarray) -> np.ndarray:
    h = np.maximum(0.0, x @ params["w1"].T + params["b1"])
    return h @ params["w2"].T + params["b2"]


def loss_and_grad(flat: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared reconstruction error of a batch and its gradient."""
    p = unpack(flat)
    pre = x @ p["w1"].T + p["b1"]
    h = np.maximum(0.0, pre)
    out = h @ p["w2"].T + p["b2"]
    diff = out - x
    loss = float(np.mean(diff**2))
    d_out = 2.0 * diff / diff.size
    g_w2 = d_out.T @ h
    g_b2 = d_out.sum(axis=0)
    d_h = (d_out @ p["w2"]) * (pre > 0)
    g_w1 = d_h.T @ x
    g_b1 = d_h.sum(axis=0)
    return loss, np.concatenate([g_w1.ravel(), g_b1, g_w2.ravel(), g_b2])


def adam_epoch(flat, m, v, t, x, lr, batch_size):
    """One pass of minibatch Adam over ``x`` in its given order."""
    b1, b2 = BETAS
    for start in range(0, len(x), batch_size):
        _loss, g = loss_and_grad(flat, x[start : start + batch_size])
        t += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        step = lr / (1 - b1**t)
        denom = np.sqrt(v) / math.sqrt(1 - b2**t) + EPS
        flat = flat - step * m / denom
    return flat, m, v, t


def squared_error(flat: np.ndarray, x: np.ndarray) -> float:
    return float(np.sum((forward(unpack(flat), x) - x) ** 2))


# ---------------------------------------------------------------- long form


def to_long(flat: np.ndarray) -> list[tuple[str, int, int, float]]:
    p = unpack(np.asarray(flat, dtype=np.float64))
    rows = []
    for name in ORDER:
        a = p[name]
        if a.ndim == 1:
            rows += [(name, i, 0, float(a[i])) for i in range(a.shape[0])]
        else:
            rows += [(name, i, j, float(a[i, j])) for i in range(a.shape[0]) for j in range(a.shape[1])]
    return rows


def from_long(rows) -> np.ndarray:
    p = {name: np.zeros(shape) for name, shape in SHAPES.items()}
    for tensor, row, col, value in rows:
        if p[tensor].ndim == 1:
            p[tensor][row] = value
        else:
            p[tensor][row, col] = value
    return np.concatenate([p[name].ravel() for name in ORDER])


WEIGHTS_SCHEMA = "tensor string, row int, col int, value double"


def weights_frame(spark, flat: np.ndarray) -> DataFrame:
    return spark.createDataFrame(to_long(flat), WEIGHTS_SCHEMA)


def weights_of(frame: DataFrame) -> np.ndarray:
    """Collect a long-form weight table (5,782 rows) into the flat vector."""
    return from_long([(r.tensor, r.row, r.col, r.value) for r in frame.collect()])


# ---------------------------------------------------------------- Spark passes


def _matrix(col, n):
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def embed(vectors: DataFrame, flat: np.ndarray, id_col: str = "oid", vec_col: str = "scaled") -> DataFrame:
    """(id, embedding float[22]): the forward pass, row by row independent."""
    bc = vectors.sparkSession.sparkContext.broadcast(np.asarray(flat, dtype=np.float64))
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type, True), T.StructField("embedding", T.ArrayType(T.FloatType()), True)])

    def run(batches):
        params = unpack(bc.value)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            out = forward(params, _matrix(batch.column(vec_col), n)).astype(np.float32)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * OUT)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.ListArray.from_arrays(offsets, pa.array(out.ravel(), pa.float32()))],
                names=[id_col, "embedding"],
            )

    return vectors.select(id_col, vec_col).mapInArrow(run, schema)


def reconstruction_losses(vectors: DataFrame, models: dict[int, np.ndarray], vec_col: str = "scaled") -> dict[int, tuple[int, float | None]]:
    """{key: (n_vectors, loss)} for several models in one pass over the vectors."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in models.items()})

    def run(batches):
        ms = bc.value
        sse = dict.fromkeys(ms, 0.0)
        count = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = _matrix(batch.column(vec_col), n)
            count += n
            for key, flat in ms.items():
                sse[key] += squared_error(flat, x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sse), pa.int64()), pa.array([count] * len(sse), pa.int64()), pa.array(list(sse.values()))],
            names=["key", "n", "sse"],
        )

    part = vectors.select(vec_col).mapInArrow(run, "key long, n long, sse double")
    rows = part.groupBy("key").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse")).collect()
    out = {}
    for r in rows:
        n = int(r["n"])
        out[int(r["key"])] = (n, (r["sse"] / (n * OUT)) if n else None)
    for key in models:
        out.setdefault(key, (0, None))
    return out


STATE_SCHEMA = T.StructType(
    [
        T.StructField("setting", T.IntegerType(), True),
        T.StructField("shard", T.IntegerType(), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("params", T.ArrayType(T.DoubleType()), True),
        T.StructField("m", T.ArrayType(T.DoubleType()), True),
        T.StructField("v", T.ArrayType(T.DoubleType()), True),
    ]
)


STATE_ARROW = pa.schema(
    [("setting", pa.int32()), ("shard", pa.int32()), ("n", pa.int64()), ("t", pa.int64()),
     ("params", pa.list_(pa.float64())), ("m", pa.list_(pa.float64())), ("v", pa.list_(pa.float64()))]
)


def _local_epoch(settings, weights_bc):
    """Cogroup function: one shard, one epoch, every setting in turn.

    The shard's vectors arrive once; each setting visits them in its own seeded
    order, starting from its averaged weights and its own carried Adam state.
    """

    def run(data: pa.Table, state: pa.Table) -> pa.Table:
        if data.num_rows == 0:
            return STATE_ARROW.empty_table()
        shard = int(data.column("shard")[0].as_py())
        oids = np.array(data.column("oid").to_pylist(), dtype=object).astype(str)
        x_all = _matrix(data.column("scaled"), data.num_rows)
        keys = np.array(data.column("order_keys").to_pylist(), dtype=np.int64)
        carried = {}
        for i in range(state.num_rows):
            carried[int(state.column("setting")[i].as_py())] = (
                np.asarray(state.column("m")[i].as_py()),
                np.asarray(state.column("v")[i].as_py()),
                int(state.column("t")[i].as_py()),
            )
        rows = {name: [] for name in STATE_ARROW.names}
        for setting, (lr, batch_size) in settings.items():
            order = np.lexsort((oids, keys[:, setting]))
            m, v, t = carried.get(setting, (np.zeros(N_PARAMS), np.zeros(N_PARAMS), 0))
            flat, m, v, t = adam_epoch(weights_bc.value[setting], m, v, t, x_all[order], lr, batch_size)
            for name, value in (("setting", setting), ("shard", shard), ("n", len(x_all)), ("t", t),
                                ("params", flat.tolist()), ("m", m.tolist()), ("v", v.tolist())):
                rows[name].append(value)
        return pa.table(rows, schema=STATE_ARROW)

    return run


def shard_count(n_vectors: int, rows_per_shard: int) -> int:
    return max(1, math.ceil(n_vectors / rows_per_shard))


def train_settings(
    vectors: DataFrame,
    settings: list[tuple[float, int]],
    seeds: list[int],
    epochs: int = 10,
    rows_per_shard: int = 100_000,
    vec_col: str = "scaled",
    id_col: str = "oid",
) -> dict[int, np.ndarray]:
    """Train one fresh network per (lr, batch size) setting; returns flat weights.

    Vectors are assigned to shards by a hash of their id seeded with the first
    seed and checkpointed; each epoch shuffles one copy of them by shard (not one
    per setting), and each shard's task trains all settings.
    """
    spark = vectors.sparkSession
    base = vectors.select(F.col(id_col).cast("string").alias("oid"), F.col(vec_col).alias("scaled"))
    n = base.count()
    shards = shard_count(n, rows_per_shard)
    sharded = (
        base.withColumn("shard", F.pmod(F.xxhash64("oid", F.lit(int(seeds[0]))), F.lit(shards)).cast("int"))
        .checkpoint()
    )
    weights = {i: init_params(seeds[i]) for i in range(len(settings))}
    state = spark.createDataFrame([], STATE_SCHEMA)
    plan = {i: s for i, s in enumerate(settings)}
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast(weights)
        keys = F.array(*[F.xxhash64("oid", F.lit(int(sd)), F.lit(epoch)) for sd in seeds]).alias("order_keys")
        data = sharded.select("shard", "oid", "scaled", keys)
        out = (
            data.groupBy("shard")
            .cogroup(state.select("setting", "shard", "t", "m", "v").groupBy("shard"))
            .applyInArrow(_local_epoch(plan, bc), STATE_SCHEMA)
        ).checkpoint()
        weights = _average(out, weights, shards, len(settings))
        state = out
        bc.unpersist()
    return weights


MAX_COLLECTED_BYTES = 64 * 1024 * 1024


def _average(out: DataFrame, weights: dict, shards: int, n_settings: int) -> dict:
    """Row-weighted mean of each setting's weights over shards, summed in shard
    order so the result does not depend on how the rows were partitioned.

    When the per-shard weights are small (size checked from the shard count),
    they are collected and summed on the driver; otherwise Spark sums them per
    weight. Both sum in the same order with the same formula.
    """
    if shards * n_settings * N_PARAMS * 8 <= MAX_COLLECTED_BYTES:
        rows = out.select("setting", "shard", "n", "params").collect()
        acc = {i: np.zeros(N_PARAMS) for i in weights}
        total = dict.fromkeys(weights, 0)
        for r in sorted(rows, key=lambda r: (r["setting"], r["shard"])):
            acc[int(r["setting"])] = acc[int(r["setting"])] + r["n"] * np.asarray(r["params"])
            total[int(r["setting"])] += int(r["n"])
        return {i: acc[i] / total[i] if total[i] else weights[i] for i in weights}
    avg = (
        out.select("setting", "shard", "n", F.posexplode("params").alias("i", "w"))
        .groupBy("setting", "i")
        .agg(F.array_sort(F.collect_list(F.struct("shard", "n", "w"))).alias("_parts"), F.sum("n").alias("_total"))
        .select(
            "setting",
            "i",
            (F.aggregate("_parts", F.lit(0.0), lambda acc, s: acc + s["n"] * s["w"]) / F.col("_total")).alias("w"),
        )
    )
    new = {i: np.zeros(N_PARAMS) for i in weights}
    for r in avg.collect():
        new[int(r["setting"])][int(r["i"])] = r["w"]
    return new
