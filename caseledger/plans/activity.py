"""Activity over time: operations per month, durations, overlaps, rest, lateness and
what is overdue or unreported.

Operation-level facts come from ``caseledger.operators.operations``; timelines per
agent use the bounded-window operators of ``caseledger.operators.intervals``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.functions.dates import lenient_date
from caseledger.functions.text import code_name_ok
from caseledger.operators.intervals import overlapping_pairs, previous_in_order
from caseledger.operators.operations import IDENTITY, operation_outcomes, operation_rows
from caseledger.plans.views import duck_date
from caseledger.sources.tables import Tables

AS_OF = datetime.date(2026, 12, 31)
LATE_AFTER_DAYS = 30
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size

_OPS_SQL = f"""
WITH r AS (SELECT *, {duck_date('start_date')} AS start_d, {duck_date('end_date')} AS end_d FROM operation_finished),
op_rows AS (
  SELECT * FROM r WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
), ops AS (
  SELECT code_name, op_type, start_d, incident_name, coalesce(min(success) = 1, false) AS ok, count(*) AS n_rows,
         max(end_d) AS last_end
  FROM op_rows GROUP BY ALL
)
"""


# --------------------------------------------------------------------------- per month and type

def monthly_counts(finished: DataFrame) -> DataFrame:
    ops = operation_outcomes(operation_rows(finished))
    return ops.groupBy(F.trunc("start_date", "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.count(F.when(F.col("op_success"), 1)).alias("n_successful"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )


def monthly_operation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_counts(Tables(spark, source_dir).operation_finished)


MONTHLY_OPERATION_COUNTS_SQL = _OPS_SQL + """
SELECT date_trunc('month', start_d)::DATE AS start_month, count(*) AS n_operations,
       count(*) FILTER (WHERE ok) AS n_successful, sum(n_rows)::BIGINT AS n_rows
FROM ops GROUP BY 1
"""


def operation_durations(finished: DataFrame) -> DataFrame:
    """One row per operation with a readable end on or after its start: op_type, days."""
    rows = operation_rows(finished, "end_date")
    ops = rows.groupBy(*IDENTITY).agg(F.max("end_date").alias("last_end"))
    days = F.datediff("last_end", "start_date")
    return ops.where(F.col("last_end").isNotNull() & (days >= 0)).select("op_type", days.alias("days"))


def durations_by_type(finished: DataFrame) -> DataFrame:
    d = operation_durations(finished)
    # percentile keeps one counter per distinct value, and durations are whole days.
    return d.groupBy("op_type").agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.avg("days").cast("double").alias("mean_days"),
        F.percentile(F.col("days"), 0.5).cast("double").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def operation_duration_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return durations_by_type(Tables(spark, source_dir).operation_finished)


OPERATION_DURATION_BY_TYPE_SQL = _OPS_SQL + """
, d AS (SELECT op_type, (last_end - start_d) AS days FROM ops WHERE last_end IS NOT NULL AND last_end >= start_d)
SELECT op_type, count(*) AS n_operations, avg(days)::DOUBLE AS mean_days, median(days)::DOUBLE AS median_days,
       max(days)::INTEGER AS max_days
FROM d GROUP BY op_type
"""


def duration_quantiles(finished: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    d = operation_durations(finished)
    q = F.percentile_approx(F.col("days"), [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("op_type").agg(F.count(F.lit(1)).alias("n_operations"), q.alias("q"))
    return out.select(
        "op_type",
        "n_operations",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return duration_quantiles(Tables(spark, source_dir).operation_finished)


# --------------------------------------------------------------------------- agents over time

def agent_operation_intervals(finished: DataFrame) -> DataFrame:
    """Per agent and operation: the start and the latest readable end of the agent's rows."""
    rows = operation_rows(finished, "end_date", "agent_code", "agent_nr").where(
        F.col("agent_code").isNotNull() & F.col("agent_nr").isNotNull()
    )
    return rows.groupBy("agent_code", "agent_nr", *IDENTITY).agg(F.max("end_date").alias("agent_end"))


def double_bookings(finished: DataFrame) -> DataFrame:
    iv = agent_operation_intervals(finished).where(
        F.col("agent_end").isNotNull() & (F.col("agent_end") >= F.col("start_date"))
    )
    pairs = overlapping_pairs(iv, ["agent_code", "agent_nr"], "start_date", "agent_end")
    return pairs.where(F.col("n_pairs") > 0).select(
        "agent_code", "agent_nr", F.col("n_intervals").alias("n_operations"), "n_pairs"
    )


def agent_double_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    return double_bookings(Tables(spark, source_dir).operation_finished)


AGENT_DOUBLE_BOOKING_SQL = f"""
WITH r AS (SELECT *, {duck_date('start_date')} AS start_d, {duck_date('end_date')} AS end_d FROM operation_finished),
iv AS (
  SELECT agent_code, agent_nr, code_name, op_type, start_d, incident_name, max(end_d) AS e
  FROM r WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
    AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
  GROUP BY ALL
), v AS (SELECT * FROM iv WHERE e IS NOT NULL AND e >= start_d),
n AS (SELECT agent_code, agent_nr, count(*) AS n_operations FROM v GROUP BY ALL),
p AS (
  SELECT a.agent_code, a.agent_nr, count(*) AS n_pairs
  FROM v a JOIN v b ON a.agent_code = b.agent_code AND a.agent_nr = b.agent_nr
   AND (a.code_name, a.op_type, a.start_d, a.incident_name) < (b.code_name, b.op_type, b.start_d, b.incident_name)
   AND a.start_d <= b.e AND b.start_d <= a.e
  GROUP BY ALL
)
SELECT n.agent_code, n.agent_nr, n.n_operations, p.n_pairs FROM n JOIN p USING (agent_code, agent_nr)
"""


def rest_days(finished: DataFrame) -> DataFrame:
    ao = agent_operation_intervals(finished)
    order = ["start_date", "code_name", "op_type", "incident_name"]
    with_prev = previous_in_order(ao, ["agent_code", "agent_nr"], order, "agent_end", "start_date", "prev_end")
    return with_prev.select(
        "agent_code", "agent_nr", "code_name", "op_type", "start_date", "incident_name", "prev_end",
        F.datediff("start_date", "prev_end").cast("int").alias("rest_days"),
    )


def agent_rest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return rest_days(Tables(spark, source_dir).operation_finished)


AGENT_REST_DAYS_SQL = f"""
WITH r AS (SELECT *, {duck_date('start_date')} AS start_d, {duck_date('end_date')} AS end_d FROM operation_finished),
ao AS (
  SELECT agent_code, agent_nr, code_name, op_type, start_d, incident_name, max(end_d) AS e
  FROM r WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
    AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
  GROUP BY ALL
), w AS (
  SELECT *, lag(e) OVER (PARTITION BY agent_code, agent_nr ORDER BY start_d, code_name, op_type, incident_name) AS prev_end
  FROM ao
)
SELECT agent_code, agent_nr, code_name, op_type, start_d AS start_date, incident_name, prev_end,
       CAST(start_d - prev_end AS INTEGER) AS rest_days
FROM w
"""


def late_rows(finished: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    d = finished.select(
        "code_name", "op_type", "incident_name", "agent_code", "agent_nr", "equipment_name", "equipment_nr",
        lenient_date("end_date").alias("end_date"), "entered_at",
    )
    days = F.datediff(F.to_date("entered_at"), F.col("end_date"))
    return d.where(F.col("end_date").isNotNull() & (days > lag_days)).withColumn("days_late", days.cast("int"))


def late_operation_rows(spark: SparkSession, source_dir: str, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    return late_rows(Tables(spark, source_dir).operation_finished, lag_days)


LATE_OPERATION_ROWS_SQL = f"""
SELECT * FROM (
  SELECT code_name, op_type, incident_name, agent_code, agent_nr, equipment_name, equipment_nr,
         {duck_date('end_date')} AS end_date, entered_at,
         CAST(entered_at::DATE - {duck_date('end_date')} AS INTEGER) AS days_late
  FROM operation_finished
) WHERE end_date IS NOT NULL AND days_late > 30
"""


# --------------------------------------------------------------------------- code names and incidents

def code_name_reuse_of(finished: DataFrame) -> DataFrame:
    ops = operation_rows(finished).where(code_name_ok("code_name")).select(*IDENTITY).distinct()
    out = ops.groupBy("code_name").agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.count_distinct("incident_name").alias("n_incidents"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    return out.where(F.col("n_operations") >= 2)


def code_name_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_name_reuse_of(Tables(spark, source_dir).operation_finished)


CODE_NAME_REUSE_SQL = _OPS_SQL + """
SELECT code_name, count(*) AS n_operations, count(DISTINCT incident_name) AS n_incidents,
       min(start_d) AS first_start, max(start_d) AS last_start
FROM ops WHERE regexp_full_match(code_name, '[A-Z][0-9]{2}') GROUP BY code_name HAVING count(*) >= 2
"""


def distinct_agents_estimate(finished: DataFrame) -> DataFrame:
    """Per incident name, an estimate of its distinct agents (sketches merged map-side, so
    a hot incident costs one sketch per task).  Small counts are nearly exact, since the
    sketch keeps their hashes as they are."""
    agent = F.when(F.col("agent_code").isNotNull() & F.col("agent_nr").isNotNull(), F.xxhash64("agent_code", "agent_nr"))
    sketches = finished.where(F.col("incident_name").isNotNull()).groupBy("incident_name").agg(F.hll_sketch_agg(agent).alias("sketch"))
    return sketches.select("incident_name", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_agents"))


def approx_distinct_agents_per_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_agents_estimate(Tables(spark, source_dir).operation_finished)


EXACT_AGENTS_PER_INCIDENT_SQL = """
SELECT incident_name, count(DISTINCT (agent_code, agent_nr)) FILTER (WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL)
       ::DOUBLE AS n_agents
FROM operation_finished WHERE incident_name IS NOT NULL GROUP BY incident_name
"""


def unreported(incident: DataFrame, finished: DataFrame, report: DataFrame) -> DataFrame:
    names = incident.where(F.col("name").isNotNull()).select(F.col("name").alias("incident_name")).distinct()
    rows = finished.where(F.col("incident_name").isNotNull())
    row_stats = rows.groupBy("incident_name").agg(F.max(lenient_date("end_date")).alias("last_end"))
    ops = operation_rows(finished).select(*IDENTITY).distinct().groupBy("incident_name").agg(
        F.count(F.lit(1)).alias("n_operations")
    )
    reported = report.where(F.col("incident_name").isNotNull()).select("incident_name").distinct()
    out = names.join(row_stats, "incident_name").join(reported, "incident_name", "left_anti")
    out = out.join(ops, "incident_name", "left")
    return out.select(
        "incident_name", F.coalesce("n_operations", F.lit(0)).cast("bigint").alias("n_operations"), "last_end"
    )


def unreported_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return unreported(t.incident, t.operation_finished, t.report)


UNREPORTED_INCIDENTS_SQL = _OPS_SQL + f"""
, names AS (SELECT DISTINCT name FROM incident WHERE name IS NOT NULL),
rs AS (SELECT incident_name, max({duck_date('end_date')}) AS last_end FROM operation_finished GROUP BY 1),
oc AS (SELECT incident_name, count(*) AS n FROM ops GROUP BY 1)
SELECT n.name AS incident_name, coalesce(oc.n, 0) AS n_operations, rs.last_end
FROM names n JOIN rs ON rs.incident_name = n.name
LEFT JOIN oc ON oc.incident_name = n.name
WHERE n.name NOT IN (SELECT incident_name FROM report WHERE incident_name IS NOT NULL)
"""


def overdue(ongoing: DataFrame, finished: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    rows = operation_rows(ongoing, "end_date", "agent_code", "agent_nr")
    done = operation_rows(finished).select(*IDENTITY).distinct()
    ops = rows.groupBy(*IDENTITY).agg(
        F.max("end_date").alias("planned_end"), F.count_distinct("agent_code", "agent_nr").alias("n_agents")
    )
    open_ops = ops.join(done, list(IDENTITY), "left_anti")
    ref = F.lit(as_of)
    late = open_ops.where(F.col("planned_end") < ref)
    return late.select(
        *IDENTITY, "planned_end", F.datediff(ref, F.col("planned_end")).cast("int").alias("days_overdue"), "n_agents"
    )


def overdue_ongoing_operations(spark: SparkSession, source_dir: str, as_of: datetime.date = AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return overdue(t.operation_ongoing, t.operation_finished, as_of)


OVERDUE_ONGOING_OPERATIONS_SQL = _OPS_SQL + f"""
, g AS (
  SELECT code_name, op_type, {duck_date('start_date')} AS start_d, incident_name, max({duck_date('end_date')}) AS planned_end,
         count(DISTINCT (agent_code, agent_nr)) FILTER (WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL) AS n_agents
  FROM operation_ongoing GROUP BY code_name, op_type, 3, incident_name
)
SELECT g.code_name, g.op_type, g.start_d AS start_date, g.incident_name, g.planned_end,
       CAST(DATE '2026-12-31' - g.planned_end AS INTEGER) AS days_overdue, g.n_agents
FROM g
WHERE g.code_name IS NOT NULL AND g.op_type IS NOT NULL AND g.start_d IS NOT NULL AND g.incident_name IS NOT NULL
  AND g.planned_end < DATE '2026-12-31'
  AND NOT EXISTS (SELECT 1 FROM ops o WHERE o.code_name = g.code_name AND o.op_type = g.op_type
                  AND o.start_d = g.start_d AND o.incident_name = g.incident_name)
"""


# --------------------------------------------------------------------------- workload and span of control

def workload_by_month(finished: DataFrame) -> DataFrame:
    """Per agent and month of start: operations, successes and days spent on them.

    Days are the agent's latest readable end minus the start, for operations that end on
    or after they start; other operations count without days.
    """
    iv = agent_operation_intervals(finished)
    ops = operation_outcomes(operation_rows(finished)).select(*IDENTITY, "op_success")
    joined = iv.join(ops, list(IDENTITY))
    days = F.datediff("agent_end", "start_date")
    return joined.groupBy("agent_code", "agent_nr", F.trunc("start_date", "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.count(F.when(F.col("op_success"), 1)).alias("n_successful"),
        F.coalesce(F.sum(F.when(days >= 0, days)), F.lit(0)).cast("bigint").alias("busy_days"),
    )


def agent_workload_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload_by_month(Tables(spark, source_dir).operation_finished)


AGENT_WORKLOAD_BY_MONTH_SQL = _OPS_SQL + """
, ao AS (
  SELECT agent_code, agent_nr, code_name, op_type, start_d, incident_name, max(end_d) AS e
  FROM op_rows WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL GROUP BY ALL
)
SELECT ao.agent_code, ao.agent_nr, date_trunc('month', ao.start_d)::DATE AS start_month, count(*) AS n_operations,
       count(*) FILTER (WHERE o.ok) AS n_successful,
       coalesce(sum(CASE WHEN ao.e >= ao.start_d THEN ao.e - ao.start_d END), 0)::BIGINT AS busy_days
FROM ao JOIN ops o USING (code_name, op_type, start_d, incident_name)
GROUP BY 1, 2, 3
"""


def span_of_control(finished: DataFrame) -> DataFrame:
    """Per leader and year of start: distinct operations, agents and equipment items."""
    rows = operation_rows(
        finished, "leader_code", "leader_nr", "agent_code", "agent_nr", "equipment_name", "equipment_nr"
    ).where(F.col("leader_code").isNotNull() & F.col("leader_nr").isNotNull())
    return rows.groupBy("leader_code", "leader_nr", F.year("start_date").alias("start_year")).agg(
        F.count_distinct(*IDENTITY).alias("n_operations"),
        F.count_distinct("agent_code", "agent_nr").alias("n_agents"),
        F.count_distinct("equipment_name", "equipment_nr").alias("n_equipment"),
    )


def leader_span_of_control(spark: SparkSession, source_dir: str) -> DataFrame:
    return span_of_control(Tables(spark, source_dir).operation_finished)


LEADER_SPAN_OF_CONTROL_SQL = _OPS_SQL + """
SELECT leader_code, leader_nr, year(start_d) AS start_year,
       count(DISTINCT (code_name, op_type, start_d, incident_name)) AS n_operations,
       count(DISTINCT (agent_code, agent_nr)) FILTER (WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL) AS n_agents,
       count(DISTINCT (equipment_name, equipment_nr))
         FILTER (WHERE equipment_name IS NOT NULL AND equipment_nr IS NOT NULL) AS n_equipment
FROM op_rows WHERE leader_code IS NOT NULL AND leader_nr IS NOT NULL
GROUP BY 1, 2, 3
"""


def end_slippage(ongoing: DataFrame, finished: DataFrame) -> DataFrame:
    """Per operation reported both while ongoing and once finished: planned and actual end."""

    def latest(df: DataFrame, name: str) -> DataFrame:
        return operation_rows(df, "end_date").groupBy(*IDENTITY).agg(F.max("end_date").alias(name)).where(F.col(name).isNotNull())

    both = latest(ongoing, "planned_end").join(latest(finished, "actual_end"), list(IDENTITY))
    return both.select(*IDENTITY, "planned_end", "actual_end", F.datediff("actual_end", "planned_end").alias("slip_days"))


def planned_end_slippage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return end_slippage(t.operation_ongoing, t.operation_finished)


PLANNED_END_SLIPPAGE_SQL = _OPS_SQL + f"""
, planned AS (
  SELECT code_name, op_type, {duck_date('start_date')} AS start_d, incident_name, max({duck_date('end_date')}) AS planned_end
  FROM operation_ongoing GROUP BY ALL
)
SELECT code_name, op_type, start_d AS start_date, incident_name, planned_end, last_end AS actual_end,
       (last_end - planned_end)::INT AS slip_days
FROM ops JOIN planned USING (code_name, op_type, start_d, incident_name)
WHERE planned_end IS NOT NULL AND last_end IS NOT NULL
"""


def active_periods(finished: DataFrame) -> DataFrame:
    """Per incident, the longest runs of days with a running operation, and the idle days before each.

    Operations are first summed by incident and day of start, so an incident's timeline has
    at most one row a day, however many operations it has.
    """
    ends = operation_rows(finished, "end_date").groupBy(*IDENTITY).agg(F.max("end_date").alias("end"))
    days = ends.where(F.col("end") >= F.col("start_date")).groupBy("incident_name", "start_date").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("incident_name").orderBy("start_date")
    seen = days.withColumn("last", F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    idle = F.datediff("start_date", "last") - 1
    opens = F.col("last").isNull() | (idle > 0)
    numbered = seen.withColumn("idle", F.when(opens, idle)).withColumn("period", F.sum(opens.cast("int")).over(w))
    return numbered.groupBy("incident_name", "period").agg(
        F.min("start_date").alias("period_start"),
        F.max("end").alias("period_end"),
        F.sum("n").alias("n_operations"),
        F.max("idle").alias("idle_days"),
    ).drop("period")


def incident_active_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_periods(Tables(spark, source_dir).operation_finished)


# Every active day on its own; runs of days share the difference to their rank.
INCIDENT_ACTIVE_PERIODS_SQL = _OPS_SQL + """
, running AS (SELECT incident_name, start_d, last_end FROM ops WHERE last_end >= start_d),
days AS (SELECT DISTINCT incident_name, unnest(generate_series(start_d, last_end, INTERVAL 1 DAY))::DATE AS d FROM running),
runs AS (SELECT *, d - (row_number() OVER (PARTITION BY incident_name ORDER BY d))::INT AS run FROM days),
periods AS (SELECT incident_name, min(d) AS a, max(d) AS b FROM runs GROUP BY incident_name, run)
SELECT incident_name, a AS period_start, b AS period_end,
       (SELECT count(*) FROM running r WHERE r.incident_name = p.incident_name AND r.start_d BETWEEN a AND b) AS n_operations,
       (a - lag(b) OVER (PARTITION BY incident_name ORDER BY a) - 1)::INT AS idle_days
FROM periods p
"""
