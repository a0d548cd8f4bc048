"""How long operations last, and when their number shifted.

Both questions are answered from counts per operation type and day or month, so what meets
in one task is bounded by the calendar and not by the number of operations.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.operators.operations import IDENTITY, operation_rows
from caseledger.plans.activity import AS_OF, operation_durations
from caseledger.plans.views import duck_date
from caseledger.sources.tables import Tables

# --------------------------------------------------------------------------- survival


def running_days(ongoing: DataFrame, finished: DataFrame, as_of: datetime.date) -> DataFrame:
    """``op_type`` and ``days`` lasted so far of operations known only as ongoing."""
    running = operation_rows(ongoing).select(*IDENTITY).distinct()
    ended = operation_rows(finished).select(*IDENTITY).distinct()
    days = F.datediff(F.lit(as_of), "start_date")
    return running.join(ended, list(IDENTITY), "left_anti").where(days >= 0).select("op_type", days.alias("days"))


def duration_survival(finished: DataFrame, ongoing: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """Per type and duration: the share of operations estimated to last longer (Kaplan-Meier).

    Operations still running on ``as_of`` count as lasting at least until then.  Leaving them
    out would make durations look too short, since long operations are the ones still running.
    """
    ended = operation_durations(finished).withColumn("ended", F.lit(1))
    running = running_days(ongoing, finished, as_of).withColumn("ended", F.lit(0))
    days = ended.unionByName(running).groupBy("op_type", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("ended").alias("n_ended"))
    by_days = Window.partitionBy("op_type").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = days.withColumn("n_at_risk", at_risk).where("n_ended > 0")
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("op_type", "days", "n_at_risk", "n_ended", survival.alias("survival"))


def operation_duration_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return duration_survival(t.operation_finished, t.operation_ongoing)


_RUNNING_SQL = f"""
WITH f AS (
  SELECT code_name, op_type, {duck_date('start_date')} AS start_d, incident_name, max({duck_date('end_date')}) AS last_end
  FROM operation_finished GROUP BY ALL
), o AS (SELECT DISTINCT code_name, op_type, {duck_date('start_date')} AS start_d, incident_name FROM operation_ongoing)
"""

# Every ended duration looks up, row by row, how many operations lasted that long.
OPERATION_DURATION_SURVIVAL_SQL = _RUNNING_SQL + f"""
, lasted AS (
  SELECT op_type, last_end - start_d AS days, 1 AS ended FROM f
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND incident_name IS NOT NULL AND last_end >= start_d
  UNION ALL
  SELECT op_type, DATE '{AS_OF}' - start_d, 0 FROM o ANTI JOIN f USING (code_name, op_type, start_d, incident_name)
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND incident_name IS NOT NULL AND start_d <= DATE '{AS_OF}'
), steps AS (
  SELECT op_type, days, count(*) AS n_ended,
         (SELECT count(*) FROM lasted l WHERE l.op_type = e.op_type AND l.days >= e.days) AS n_at_risk
  FROM lasted e WHERE ended = 1 GROUP BY op_type, days
)
SELECT op_type, days::INT AS days, n_at_risk, n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY op_type ORDER BY days) AS survival
FROM steps
"""

# --------------------------------------------------------------------------- change points

LEAST_MONTHS = 6  # of a period


def best_periods(counts: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Starts of the periods that cut a series at the smallest cost.

    The cost is the squared distance of all values from their period's mean, plus a price for
    each period that grows with the noise between neighbours.
    """
    n = len(counts)
    noise = float(np.mean(np.diff(counts) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * least or noise == 0:
        return [0]
    price = 3 * math.log(n) * noise
    centred = counts - counts.mean()  # keeps sums of squares small
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        first = np.arange(0, end - least + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + spread + price
        start[end] = int(np.argmin(total))
        cost[end] = total[start[end]]
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def _periods(months: pd.DataFrame) -> pd.DataFrame:
    """Periods of one operation type, whose ``month`` counts months and whose gaps are zero."""
    months = months.sort_values("month")
    first = int(months["month"].iloc[0])
    counts = np.zeros(int(months["month"].iloc[-1]) - first + 1)
    counts[months["month"].to_numpy() - first] = months["n"]
    starts = best_periods(counts)
    ends = [*starts[1:], len(counts)]
    totals = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
    return pd.DataFrame(
        {
            "op_type": months["op_type"].iloc[0],
            "first": [first + a for a in starts],
            "last": [first + b - 1 for b in ends],
            "n_operations": totals,
            "mean_per_month": [n / (b - a) for n, a, b in zip(totals, starts, ends)],
        }
    )


def change_points(finished: DataFrame, ongoing: DataFrame) -> DataFrame:
    """Per type, periods in which about equally many operations started each month."""
    both = operation_rows(finished).select(*IDENTITY).unionByName(operation_rows(ongoing).select(*IDENTITY)).distinct()
    month = F.year("start_date") * 12 + F.month("start_date") - 1
    counts = both.groupBy("op_type", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    schema = "op_type string, first int, last int, n_operations long, mean_per_month double"
    found = counts.groupBy("op_type").applyInPandas(_periods, schema)
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.pmod(c, F.lit(12)) + 1, F.lit(1))
    return found.select("op_type", day("first").alias("first_month"), day("last").alias("last_month"), "n_operations", "mean_per_month")


def activity_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return change_points(t.operation_finished, t.operation_ongoing)
