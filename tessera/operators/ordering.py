"""Distributed 1-based row positions in a total order.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task. Instead the rows are range-partitioned and sorted by
Spark, each task numbers its own rows, and a per-partition offset (one small
row per partition) is added back. The sorted, numbered rows are checkpointed
to the shared checkpoint folder first, so both uses of them see the same
partitioning even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """``df`` plus a ``name`` column holding each row's 1-based position in ``order_cols`` order.

    Ties get distinct, arbitrary consecutive positions.
    """
    numbered = (
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a size bounded by the partition count, never by the data.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), on="_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )
