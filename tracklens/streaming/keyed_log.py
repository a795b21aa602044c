"""A keyed table kept current by a stream: one folder per micro-batch, newest wins.

Each micro-batch writes the new values of the keys it changed, once, to
``<path>/batch=<id>/attempt=<a>``; replaying a batch after a restart finds its
committed attempt and writes nothing, and an attempt that stopped half way has no
commit marker and is never read. Readers take, per key, the row of the greatest
batch id; a batch may write a tombstone (``_deleted`` true) to remove a key.
Reading "before" a batch ignores that batch's own folder, which keeps a replay
idempotent.

Keys are dealt into ``parts`` by the hash of their first column. Every
``snapshot_every`` batches, the parts that changed since the last snapshot are stored
whole under ``<path>_snapshot``, with a list of where each part was last stored. A
batch that names its keys reads only their parts, and the few batches since the last
snapshot, so its cost follows what it touches, not the table or the stream's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.sources.versions import committed_attempt, committed_attempts, partition_values, write_once


class KeyedLog:
    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, snapshot_every: int = 16, parts: int = 64
    ):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), list(keys), schema
        # Another number of parts deals keys differently, so its snapshots lie elsewhere.
        self.snapshots = f"{self.path}_snapshot/parts={parts}"
        self.snapshot_every, self.parts = snapshot_every, parts

    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField("_deleted", T.BooleanType(), True),
                T.StructField("batch", T.LongType(), True),
                T.StructField("attempt", T.StringType(), True),
            ]
        )

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.parts)).cast("int")

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts that hold these keys; at most ``parts`` numbers reach the driver."""
        return sorted(r[0] for r in keys.select(self._part()).distinct().collect())

    def _snapshot_ids(self) -> list[int]:
        """Ids of committed snapshots."""
        return sorted(int(v) for v in committed_attempts(self.spark, f"{self.snapshots}/list", "at="))

    def _last_snapshot(self, before: int | None) -> int | None:
        """The newest snapshot before a batch; looks at the places where the latest ones belong first."""
        if before is not None and self.snapshot_every:
            newest = (before - 1) // self.snapshot_every * self.snapshot_every
            for s in (newest, newest - self.snapshot_every):
                if s > 0 and committed_attempt(self.spark, f"{self.snapshots}/list/at={s}"):
                    return s
        usable = [s for s in self._snapshot_ids() if before is None or s < before]
        return usable[-1] if usable else None

    def _places(self, snapshot: int | None) -> dict[int, int]:
        """{part: id of the snapshot that last stored it}."""
        if snapshot is None:
            return {}
        folder = committed_attempt(self.spark, f"{self.snapshots}/list/at={snapshot}")
        return {r.part: r.at for r in self.spark.read.schema("part int, at long").parquet(folder).collect()}

    def _batches(self, after: int | None, before: int | None) -> DataFrame:
        """The rows written by batches ``after`` < id < ``before``."""
        if after is not None and before is not None:
            found = {b: committed_attempt(self.spark, f"{self.path}/batch={b}") for b in range(after + 1, before)}
            folders = [folder for folder in found.values() if folder]
        else:
            folders = [
                f"{self.path}/batch={b}/attempt={a}"
                for b, a in committed_attempts(self.spark, self.path, "batch=").items()
                if (after is None or int(b) > after) and (before is None or int(b) < before)
            ]
        if not folders:
            return self.spark.createDataFrame([], self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).option("basePath", self.path).parquet(*folders)

    def _stored_parts(self, places: dict[int, int]) -> DataFrame | None:
        """The stored rows of some parts, each from the snapshot that holds it."""
        folders = [f"{committed_attempt(self.spark, f'{self.snapshots}/at={at}')}/part={part}" for part, at in places.items()]
        if not folders:
            return None
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return rows.withColumns({"_deleted": F.lit(False), "batch": F.lit(-1).cast("long"), "attempt": F.lit(None).cast("string")})

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table before a batch, or as it is now. With ``keys``, a table that has the first
        key column, only rows with one of its values, from the parts that can hold them."""
        if keys is None:
            return self._resolved(before)
        return self._resolved(before, lambda: self.parts_of(keys)).join(keys.select(self.keys[0]).distinct(), self.keys[0], "left_semi")

    def _resolved(self, before: int | None, parts_wanted: Callable[[], list[int]] | None = None) -> DataFrame:
        last = self._last_snapshot(before)
        raw = self._batches(last, before)
        places = self._places(last)
        if places and parts_wanted:
            parts = parts_wanted()
            raw = raw.where(self._part().isin(parts))
            places = {part: at for part, at in places.items() if part in parts}
        base = self._stored_parts(places)
        if base is not None:
            raw = raw.unionByName(base)
        fields = [f.name for f in self.schema.fields if f.name not in self.keys] + ["_deleted"]
        latest = raw.groupBy(*self.keys).agg(F.max_by(F.struct(*fields), "batch").alias("_v"))
        out = latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in fields])
        return out.where(~F.coalesce(F.col("_deleted"), F.lit(False))).select(*[f.name for f in self.schema.fields])

    def write(self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None) -> None:
        """Store new values (and tombstones for the keys in ``deleted``); every
        ``snapshot_every`` batches, also store the parts that changed."""
        cols = [f.name for f in self.schema.fields]
        out = rows.select(*cols).withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tomb = deleted.select(*self.keys)
            for f in self.schema.fields:
                if f.name not in self.keys:
                    tomb = tomb.withColumn(f.name, F.lit(None).cast(f.dataType))
            out = out.unionByName(tomb.select(*cols).withColumn("_deleted", F.lit(True)))
        write_once(out, f"{self.path}/batch={int(batch_id)}")
        if self.snapshot_every and int(batch_id) > 0 and int(batch_id) % self.snapshot_every == 0:
            self.snapshot(int(batch_id))

    def snapshot(self, batch_id: int) -> None:
        """Store the parts that changed since the last snapshot, as of ``batch_id`` (inclusive)."""
        last = self._last_snapshot(batch_id)
        changed = self.parts_of(self._batches(last, batch_id + 1))
        # The snapshot being made is not listed yet, so this reads from the last one.
        rows = self._resolved(batch_id + 1, lambda: changed).where(self._part().isin(changed)).withColumn("part", self._part())
        folder = write_once(rows.repartition("part"), f"{self.snapshots}/at={batch_id}", partition_by=["part"])
        held = partition_values(self.spark, folder, "part")
        places = {part: at for part, at in self._places(last).items() if part not in changed}
        places |= {int(part): batch_id for part in held}
        listed = self.spark.createDataFrame(sorted(places.items()), "part int, at long").coalesce(1)
        write_once(listed, f"{self.snapshots}/list/at={batch_id}")
