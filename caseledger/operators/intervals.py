"""Interval operators over per-member timelines.

Both operators avoid putting a member's whole timeline in one task:

* ``overlapping_pairs`` counts overlapping interval pairs per member from per-day
  counts of starts and ends.  A member has at most one row per calendar day, so the
  window it runs is bounded by the calendar, not by the number of intervals.
* ``previous_in_order`` finds each row's predecessor within a member's order by
  splitting the timeline into week buckets: the predecessor is found inside the bucket,
  and the first row of a bucket takes the last row of the member's previous bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, member: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """Per member: intervals, and unordered pairs with s_i <= e_j and s_j <= e_i.

    Every interval must have start <= end.  Two intervals fail to overlap exactly when
    one ends strictly before the other starts, so
    pairs = n(n-1)/2 - sum over intervals j of #{i : e_i < s_j}.
    """
    member = list(member)
    starts = intervals.groupBy(*member, F.col(start).alias("day")).agg(F.count(F.lit(1)).alias("n_start"))
    ends = intervals.groupBy(*member, F.col(end).alias("day")).agg(F.count(F.lit(1)).alias("n_end"))
    days = starts.join(ends, [*member, "day"], "full").na.fill(0, ["n_start", "n_end"])
    earlier = Window.partitionBy(*member).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("ended_before", F.coalesce(F.sum("n_end").over(earlier), F.lit(0)))
    per_member = days.groupBy(*member).agg(
        F.sum("n_start").alias("n"), F.sum(F.col("n_start") * F.col("ended_before")).alias("apart")
    )
    return per_member.select(
        *member,
        F.col("n").cast("bigint").alias("n_intervals"),
        F.expr("n * (n - 1) div 2 - apart").cast("bigint").alias("n_pairs"),
    )


def previous_in_order(
    df: DataFrame,
    member: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket_of: str,
    out: str = "prev_value",
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row in the member's order (NULL for the first).

    ``order`` must be a total order within the member whose first column is a date,
    ``bucket_of``; rows are bucketed by the week of that date.
    """
    member, order = list(member), list(order)
    b = df.withColumn("_bucket", F.date_trunc("week", F.col(bucket_of)).cast("date"))
    inside = Window.partitionBy(*member, "_bucket").orderBy(*order)
    b = b.withColumn("_prev", F.lag(value).over(inside)).withColumn("_rn", F.row_number().over(inside))
    last = b.groupBy(*member, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    buckets = Window.partitionBy(*member).orderBy("_bucket")
    last = last.select(*member, "_bucket", F.lag("_last").over(buckets).alias("_prev_bucket"))
    joined = b.join(last, [*member, "_bucket"])
    return joined.withColumn(
        out, F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev"))
    ).drop("_bucket", "_prev", "_rn", "_prev_bucket")
