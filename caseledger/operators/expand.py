"""Joins whose output carries only the join key.

When a many-to-many equi-join projects nothing but the key, every output row for a key
is the same, so the join reduces to counting each side per key and emitting
``left_count * right_count`` copies.  Counting combines map-side, so a key held by a
third of all rows costs one row in the shuffle; the copies are then emitted in chunks
of bounded size (``CHUNK_ROWS``) spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def key_product(left: DataFrame, left_key: str, right: DataFrame, right_key: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row (left_key, right_key) per matching pair of rows; NULL keys never match."""
    lc = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    pairs = lc.join(rc, "_k").select("_k", (F.col("_l") * F.col("_r")).alias("_n"))
    n_chunks = F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("int")
    chunks = pairs.select(
        "_k", "_n", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk")
    ).select(
        "_k",
        F.least(F.lit(chunk_rows).cast("bigint"), F.col("_n") - F.col("_chunk") * F.lit(chunk_rows)).alias("_len"),
        "_chunk",
    )
    # Chunk rows are tiny but large once expanded; with a stated number of partitions
    # adaptive execution does not merge them into one task.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, "_k", "_chunk")
    rows = spread.select("_k", F.explode(F.sequence(F.lit(1), F.col("_len").cast("int"))).alias("_i"))
    if left_key == right_key:
        return rows.select(F.col("_k").alias(left_key))
    return rows.select(F.col("_k").alias(left_key), F.col("_k").alias(right_key))
