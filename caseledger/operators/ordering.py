"""Distributed ordering helpers.

``with_positions`` numbers rows 1..n in a total order without a global window: the
rows are range-partitioned and sorted, the sorted result is checkpointed so that its
partitions are fixed, each partition's size is counted, and every row adds its
partition's offset to its place within the partition.  Only one row per partition
(the offsets) is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "row_position") -> DataFrame:
    shared_dir(df.sparkSession)  # the checkpoint below needs the shared folder
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    # One row per partition of the sorted data: small by construction.
    out = ordered.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + local + 1).cast("bigint").alias(name), *[F.col(c) for c in df.columns]
    )


def sorted_layout(df: DataFrame, cols: Sequence[str | Column], path: str) -> None:
    """Write ``df`` ordered by ``cols`` across and within files.

    Range partitioning gives each file a slice of the order, so min/max statistics let
    readers skip files for range lookups; the sort inside each file keeps row order.  End
    ``cols`` with a key, so that many rows equal in the first column span several files.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *exprs).sortWithinPartitions(*exprs).write.mode("overwrite").parquet(path)
