"""Dense 0-based row numbers in a global (or per-group) order, without a single-task sort.

Rows are range partitioned on (group, order) keys and numbered within each range;
a per-range offset lifts local numbers to numbers within the whole group. A hot
group spans several ranges, so no task ever sorts more than one range. The range
layout is checkpointed so that the numbering and the offsets see the same
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order_cols: list[str | Column],
    out: str = "position",
    group_cols: list[str] | tuple = (),
) -> DataFrame:
    group_cols = list(group_cols)
    ranged = df.repartitionByRange(*group_cols, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order_cols)) - 1
    )
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not group_cols:
        # One row per partition: a table bounded by the partition count.
        offsets = F.broadcast(offsets)
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
