"""Success statistics and derived counts over the registry's feeds.

Every function here has a DataFrame form (taking the input tables) and a source form
``name(spark, source_dir)`` that reads the raw feeds.  Aggregations are partial first:
Spark combines map-side, so a busy agent or a hot incident reaches the shuffle as one
row per map task, not as its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.functions.dates import lenient_date
from caseledger.functions.numbers import percent_label, share_two_places
from caseledger.functions.text import count_lines
from caseledger.operators.operations import (
    IDENTITY,
    member_totals,
    operation_rows,
)
from caseledger.sources.tables import Tables


# --------------------------------------------------------------------------- agents

def success_rate_by_agent(finished: DataFrame) -> DataFrame:
    """Per (agent_code, agent_nr): the mean success flag as a whole-percent label and
    the number of rows with a code name.  NULL flags are skipped by the mean only."""
    return finished.groupBy("agent_code", "agent_nr").agg(
        percent_label(F.sum("success"), F.count("success")).alias("success_label"),
        F.count("code_name").alias("n_operations"),
    )


def agent_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return success_rate_by_agent(Tables(spark, source_dir).operation_finished)


AGENT_SUCCESS_RATE_SQL = """
SELECT agent_code, agent_nr,
       CASE WHEN count(success) = 0 THEN NULL
            WHEN sum(success) >= 0
              THEN CAST((200 * sum(success) + count(success)) // (2 * count(success)) AS VARCHAR) || ' %'
            ELSE '-' || CAST((-200 * sum(success) + count(success)) // (2 * count(success)) AS VARCHAR) || ' %'
       END AS success_label,
       count(code_name) AS n_operations
FROM operation_finished
GROUP BY agent_code, agent_nr
"""


def _with_zero_totals(keys: DataFrame, totals: DataFrame, key: list[str], member: list[str]) -> DataFrame:
    cond = [keys[k] == totals[m] for k, m in zip(key, member)]
    joined = keys.join(totals, cond, "left")
    return joined.select(
        *[keys[k] for k in key],
        F.coalesce(totals["n_operations"], F.lit(0)).cast("bigint").alias("n_operations"),
        F.coalesce(totals["n_successful"], F.lit(0)).cast("bigint").alias("n_successful"),
    )


def operation_totals_by_agent(field_agent: DataFrame, finished: DataFrame) -> DataFrame:
    """Per field agent: distinct operations taken part in and how many succeeded."""
    keys = field_agent.select("code", "nr").distinct()
    totals = member_totals(operation_rows(finished, "agent_code", "agent_nr"), ["agent_code", "agent_nr"])
    return _with_zero_totals(keys, totals, ["code", "nr"], ["agent_code", "agent_nr"])


def agent_operation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return operation_totals_by_agent(t.field_agent, t.operation_finished)


# Operations and their success, shared by the SQL statements of this module.
OPERATIONS_SQL = """
WITH op_rows AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(trim(start_date, ' '), '%Y-%m-%d')::DATE END AS start_d
  FROM operation_finished
), ops AS (
  SELECT code_name, op_type, start_d, incident_name, coalesce(min(success) = 1, false) AS ok
  FROM op_rows
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
  GROUP BY ALL
)
"""

AGENT_OPERATION_TOTALS_SQL = OPERATIONS_SQL + """
, pairs AS (
  SELECT DISTINCT r.agent_code, r.agent_nr, o.code_name, o.op_type, o.start_d, o.incident_name, o.ok
  FROM op_rows r JOIN ops o USING (code_name, op_type, start_d, incident_name)
)
SELECT a.code, a.nr, count(p.ok) AS n_operations, count(*) FILTER (WHERE p.ok) AS n_successful
FROM (SELECT DISTINCT code, nr FROM field_agent) a
LEFT JOIN pairs p ON p.agent_code = a.code AND p.agent_nr = a.nr
GROUP BY a.code, a.nr
"""


def top_agents(totals: DataFrame, top: int = 10) -> DataFrame:
    """Agents ranked by successful operations, ties sharing a rank, ranks up to ``top``.

    The rank of a count is one plus the number of agents with a larger count, so it is
    computed on the histogram of counts (at most one row per distinct count) and joined
    back; no task ever sees every agent.
    """
    ranked = totals.where(F.col("n_successful") > 0)
    hist = ranked.groupBy("n_successful").agg(F.count(F.lit(1)).alias("n_agents"))
    w = Window.orderBy(F.col("n_successful").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "n_successful",
        (F.coalesce(F.sum("n_agents").over(w), F.lit(0)) + 1).cast("int").alias("success_rank"),
    ).where(F.col("success_rank") <= top)
    return ranked.join(hist, "n_successful").select(
        "success_rank", "code", "nr", "n_successful", "n_operations"
    )


def top_agents_by_success(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return top_agents(operation_totals_by_agent(t.field_agent, t.operation_finished))


TOP_AGENTS_BY_SUCCESS_SQL = AGENT_OPERATION_TOTALS_SQL.replace(
    "SELECT a.code, a.nr, count(p.ok)", ", totals AS (SELECT a.code, a.nr, count(p.ok)", 1
) + """)
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY n_successful DESC) AS INTEGER) AS success_rank,
         code, nr, n_successful, n_operations
  FROM totals WHERE n_successful > 0
) WHERE success_rank <= 10
"""


def leader_agent_pair_totals(finished: DataFrame) -> DataFrame:
    member = ["leader_code", "leader_nr", "agent_code", "agent_nr"]
    return member_totals(operation_rows(finished, *member), member)


def leader_agent_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return leader_agent_pair_totals(Tables(spark, source_dir).operation_finished)


LEADER_AGENT_PAIRS_SQL = OPERATIONS_SQL + """
SELECT r.leader_code, r.leader_nr, r.agent_code, r.agent_nr,
       count(DISTINCT (o.code_name, o.op_type, o.start_d, o.incident_name)) AS n_operations,
       count(DISTINCT (o.code_name, o.op_type, o.start_d, o.incident_name)) FILTER (WHERE o.ok) AS n_successful
FROM op_rows r JOIN ops o USING (code_name, op_type, start_d, incident_name)
WHERE r.leader_code IS NOT NULL AND r.leader_nr IS NOT NULL AND r.agent_code IS NOT NULL AND r.agent_nr IS NOT NULL
GROUP BY ALL
"""


# --------------------------------------------------------------------------- leaders

def leader_stats(leader: DataFrame, finished: DataFrame) -> DataFrame:
    """Per group leader: operations led, successful ones and their share."""
    keys = leader.select("code", "nr").distinct()
    totals = member_totals(operation_rows(finished, "leader_code", "leader_nr"), ["leader_code", "leader_nr"])
    out = _with_zero_totals(keys, totals, ["code", "nr"], ["leader_code", "leader_nr"])
    return out.withColumn("success_share", share_two_places("n_successful", "n_operations"))


def leader_success_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return leader_stats(t.leader, t.operation_finished)


LEADER_SUCCESS_STATS_SQL = OPERATIONS_SQL + """
, pairs AS (
  SELECT DISTINCT r.leader_code, r.leader_nr, o.code_name, o.op_type, o.start_d, o.incident_name, o.ok
  FROM op_rows r JOIN ops o USING (code_name, op_type, start_d, incident_name)
), t AS (
  SELECT l.code, l.nr, count(p.ok) AS n_operations, count(*) FILTER (WHERE p.ok) AS n_successful
  FROM (SELECT DISTINCT code, nr FROM leader) l
  LEFT JOIN pairs p ON p.leader_code = l.code AND p.leader_nr = l.nr
  GROUP BY l.code, l.nr
)
SELECT code, nr, n_operations, n_successful,
       CASE WHEN n_operations > 0
            THEN CAST(((200 * n_successful + n_operations) // (2 * n_operations)) / 100 AS DECIMAL(3,2)) END
         AS success_share
FROM t
"""


# --------------------------------------------------------------------------- incidents

def mean_grade_by_incident(incident: DataFrame, observation: DataFrame) -> DataFrame:
    names = incident.where(F.col("name").isNotNull()).select("name").distinct()
    grades = observation.where(F.col("grade").isNotNull()).groupBy("incident_name").agg(
        F.count(F.lit(1)).alias("n_observations"), F.avg("grade").alias("mean_grade")
    )
    joined = names.join(grades, names["name"] == grades["incident_name"], "left")
    return joined.select(
        "name",
        F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"),
        F.col("mean_grade").cast("double").alias("mean_grade"),
    )


def incident_mean_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return mean_grade_by_incident(t.incident, t.observation)


INCIDENT_MEAN_GRADE_SQL = """
SELECT i.name, count(o.grade) AS n_observations, avg(o.grade)::DOUBLE AS mean_grade
FROM (SELECT DISTINCT name FROM incident WHERE name IS NOT NULL) i
LEFT JOIN observation o ON o.incident_name = i.name
GROUP BY i.name
"""


def incident_profiles(
    incident: DataFrame, finished: DataFrame, report: DataFrame, observation: DataFrame
) -> DataFrame:
    """One profile per incident name: rows, operations, success, agents, time range,
    reports and mean observation grade."""

    names = incident.where(F.col("name").isNotNull()).select("name").distinct()
    rows = finished.where(F.col("incident_name").isNotNull())
    row_stats = rows.groupBy("incident_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("agent_code", "agent_nr").alias("n_agents"),
        F.min(lenient_date("start_date")).alias("first_start"),
        F.max(lenient_date("end_date")).alias("last_end"),
    )
    ops =operation_rows(finished).groupBy(*IDENTITY).agg(
        F.coalesce(F.min("success") == 1, F.lit(False)).alias("ok")
    )
    op_stats = ops.groupBy("incident_name").agg(
        F.count(F.lit(1)).alias("n_operations"), F.count(F.when(F.col("ok"), 1)).alias("n_successful")
    )
    reports = report.where(F.col("incident_name").isNotNull()).groupBy("incident_name").agg(
        F.count(F.lit(1)).alias("n_reports")
    )
    grades = mean_grade_by_incident(incident, observation).select("name", "mean_grade")
    out = (
        names.join(row_stats.withColumnRenamed("incident_name", "name"), "name", "left")
        .join(op_stats.withColumnRenamed("incident_name", "name"), "name", "left")
        .join(reports.withColumnRenamed("incident_name", "name"), "name", "left")
        .join(grades, "name", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "name",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_operations", zero).alias("n_operations"),
        F.coalesce("n_successful", zero).alias("n_successful"),
        F.coalesce("n_agents", zero).alias("n_agents"),
        "first_start",
        "last_end",
        F.coalesce("n_reports", zero).alias("n_reports"),
        "mean_grade",
    )


def incident_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return incident_profiles(t.incident, t.operation_finished, t.report, t.observation)


# --------------------------------------------------------------------------- equipment

def equipment_usage_of(equipment: DataFrame, finished: DataFrame) -> DataFrame:
    keys = equipment.select("name", "nr").distinct()
    rows = finished.where(F.col("equipment_name").isNotNull() & F.col("equipment_nr").isNotNull())
    row_stats = rows.groupBy("equipment_name", "equipment_nr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("agent_code", "agent_nr").alias("n_agents"),
    )
    op_stats = member_totals(
        operation_rows(finished, "equipment_name", "equipment_nr"), ["equipment_name", "equipment_nr"]
    )
    out = keys.join(
        row_stats, (keys["name"] == row_stats["equipment_name"]) & (keys["nr"] == row_stats["equipment_nr"]), "left"
    ).select(keys["name"], keys["nr"], "n_rows", "n_agents")
    out = out.join(
        op_stats, (out["name"] == op_stats["equipment_name"]) & (out["nr"] == op_stats["equipment_nr"]), "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "name",
        "nr",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_operations", zero).alias("n_operations"),
        F.coalesce("n_successful", zero).alias("n_successful"),
        F.coalesce("n_agents", zero).alias("n_agents"),
    )


def equipment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return equipment_usage_of(t.equipment, t.operation_finished)


def favourite_use(field_agent: DataFrame, agent_equipment: DataFrame, finished: DataFrame) -> DataFrame:
    """Per field agent: rows with equipment, and those using a favourite of theirs."""
    keys = field_agent.select("code", "nr").distinct()
    fav_cols = ["equipment_name", "equipment_nr", "agent_code", "agent_nr"]
    favourites = agent_equipment.select(*fav_cols).distinct().withColumn("is_fav", F.lit(True))
    rows = finished.where(
        F.col("equipment_name").isNotNull() & F.col("equipment_nr").isNotNull()
        & F.col("agent_code").isNotNull() & F.col("agent_nr").isNotNull()
    ).select(*fav_cols)
    # Pre-aggregate rows per four-column pair before meeting the favourites.
    pair_counts = rows.groupBy(*fav_cols).agg(F.count(F.lit(1)).alias("n"))
    flagged = pair_counts.join(favourites, fav_cols, "left")
    per_agent = flagged.groupBy("agent_code", "agent_nr").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("is_fav"), F.col("n"))).alias("n_favourite")
    )
    out = keys.join(
        per_agent, (keys["code"] == per_agent["agent_code"]) & (keys["nr"] == per_agent["agent_nr"]), "left"
    )
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_fav = F.coalesce("n_favourite", F.lit(0)).cast("bigint")
    return out.select(
        "code",
        "nr",
        n_rows.alias("n_rows"),
        n_fav.alias("n_favourite"),
        F.when(n_rows > 0, n_fav / n_rows).cast("double").alias("share"),
    )


def favourite_equipment_use(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return favourite_use(t.field_agent, t.agent_equipment, t.operation_finished)


FAVOURITE_EQUIPMENT_USE_SQL = """
WITH fav AS (SELECT DISTINCT equipment_name, equipment_nr, agent_code, agent_nr FROM agent_equipment),
rows AS (
  SELECT f.agent_code, f.agent_nr, (v.agent_code IS NOT NULL) AS is_fav
  FROM operation_finished f
  LEFT JOIN fav v USING (equipment_name, equipment_nr, agent_code, agent_nr)
  WHERE f.equipment_name IS NOT NULL AND f.equipment_nr IS NOT NULL
)
SELECT a.code, a.nr, count(r.agent_code) AS n_rows, count(*) FILTER (WHERE r.is_fav) AS n_favourite,
       CASE WHEN count(r.agent_code) > 0
            THEN (count(*) FILTER (WHERE r.is_fav))::DOUBLE / count(r.agent_code) END AS share
FROM (SELECT DISTINCT code, nr FROM field_agent) a
LEFT JOIN rows r ON r.agent_code = a.code AND r.agent_nr = a.nr
GROUP BY a.code, a.nr
"""


# --------------------------------------------------------------------------- reports

def report_lines(report: DataFrame) -> DataFrame:
    return report.select(
        "report_date", "title", F.col("n_lines").alias("n_lines_hand"), count_lines("body").alias("n_lines")
    )


def report_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_lines(Tables(spark, source_dir).report)


REPORT_LINE_COUNT_SQL = """
SELECT report_date, title, n_lines AS n_lines_hand,
       CAST(length(body) - length(replace(body, chr(10), '')) + 1 AS INTEGER) AS n_lines
FROM report
"""


def line_mismatches(report: DataFrame) -> DataFrame:
    lines = report_lines(report.where(F.col("n_lines").isNotNull() & F.col("body").isNotNull()))
    return lines.where(F.col("n_lines") != F.col("n_lines_hand")).withColumn(
        "difference", (F.col("n_lines") - F.col("n_lines_hand")).cast("int")
    )


def report_line_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_mismatches(Tables(spark, source_dir).report)


REPORT_LINE_MISMATCH_SQL = """
SELECT * FROM (
  SELECT report_date, title, n_lines AS n_lines_hand,
         CAST(length(body) - length(replace(body, chr(10), '')) + 1 AS INTEGER) AS n_lines,
         CAST(length(body) - length(replace(body, chr(10), '')) + 1 - n_lines AS INTEGER) AS difference
  FROM report WHERE body IS NOT NULL AND n_lines IS NOT NULL
) WHERE difference <> 0
"""


def followup_counts(report: DataFrame, followup: DataFrame) -> DataFrame:
    keys = report.select("report_date", "title").distinct()
    counts = followup.groupBy("report_date", "title").agg(F.count(F.lit(1)).alias("n"))
    joined = keys.join(
        counts,
        (keys["report_date"] == counts["report_date"]) & (keys["title"] == counts["title"]),
        "left",
    )
    return joined.select(
        keys["report_date"], keys["title"], F.coalesce(counts["n"], F.lit(0)).cast("bigint").alias("n_followups")
    )


def report_followup_count(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return followup_counts(t.report, t.report_followup)


REPORT_FOLLOWUP_COUNT_SQL = """
SELECT r.report_date, r.title, count(f.title) AS n_followups
FROM (SELECT DISTINCT report_date, title FROM report) r
LEFT JOIN report_followup f ON f.report_date = r.report_date AND f.title = r.title
GROUP BY r.report_date, r.title
"""


def first_followups(report: DataFrame, followup: DataFrame) -> DataFrame:

    keys = report.select("report_date", "title").distinct().where(lenient_date("report_date").isNotNull())
    stats = followup.groupBy("report_date", "title").agg(
        F.count(F.lit(1)).alias("n_followups"), F.min("followup_at").alias("first_followup_at")
    )
    joined = keys.join(stats, ["report_date", "title"], "inner")
    return joined.select(
        "report_date",
        "title",
        "n_followups",
        "first_followup_at",
        F.datediff(F.to_date("first_followup_at"), lenient_date("report_date")).cast("int").alias("days_to_first"),
    )


def followup_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return first_followups(t.report, t.report_followup)


_DUCK_START = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime(trim({c}, ' '), '%Y-%m-%d')::DATE END"
)

INCIDENT_SUMMARY_SQL = OPERATIONS_SQL + f"""
, names AS (SELECT DISTINCT name FROM incident WHERE name IS NOT NULL),
rs AS (
  SELECT incident_name, count(*) AS n_rows,
         count(DISTINCT (agent_code, agent_nr)) FILTER (WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL) AS n_agents,
         min({_DUCK_START.format(c='start_date')}) AS first_start, max({_DUCK_START.format(c='end_date')}) AS last_end
  FROM operation_finished GROUP BY 1
), os AS (SELECT incident_name, count(*) AS n_operations, count(*) FILTER (WHERE ok) AS n_successful FROM ops GROUP BY 1),
rp AS (SELECT incident_name, count(*) AS n_reports FROM report GROUP BY 1),
g AS (SELECT incident_name, avg(grade)::DOUBLE AS mean_grade FROM observation WHERE grade IS NOT NULL GROUP BY 1)
SELECT n.name, coalesce(rs.n_rows, 0) AS n_rows, coalesce(os.n_operations, 0) AS n_operations,
       coalesce(os.n_successful, 0) AS n_successful, coalesce(rs.n_agents, 0) AS n_agents,
       rs.first_start, rs.last_end, coalesce(rp.n_reports, 0) AS n_reports, g.mean_grade
FROM names n
LEFT JOIN rs ON rs.incident_name = n.name LEFT JOIN os ON os.incident_name = n.name
LEFT JOIN rp ON rp.incident_name = n.name LEFT JOIN g ON g.incident_name = n.name
"""

EQUIPMENT_USAGE_SQL = OPERATIONS_SQL + """
, keys AS (SELECT DISTINCT name, nr FROM equipment),
rs AS (
  SELECT equipment_name, equipment_nr, count(*) AS n_rows,
         count(DISTINCT (agent_code, agent_nr)) FILTER (WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL) AS n_agents
  FROM operation_finished GROUP BY 1, 2
), pairs AS (
  SELECT DISTINCT r.equipment_name, r.equipment_nr, o.code_name, o.op_type, o.start_d, o.incident_name, o.ok
  FROM op_rows r JOIN ops o USING (code_name, op_type, start_d, incident_name)
), os AS (
  SELECT equipment_name, equipment_nr, count(*) AS n_operations, count(*) FILTER (WHERE ok) AS n_successful
  FROM pairs GROUP BY 1, 2
)
SELECT k.name, k.nr, coalesce(rs.n_rows, 0) AS n_rows, coalesce(os.n_operations, 0) AS n_operations,
       coalesce(os.n_successful, 0) AS n_successful, coalesce(rs.n_agents, 0) AS n_agents
FROM keys k
LEFT JOIN rs ON rs.equipment_name = k.name AND rs.equipment_nr = k.nr
LEFT JOIN os ON os.equipment_name = k.name AND os.equipment_nr = k.nr
"""

FOLLOWUP_LATENCY_SQL = f"""
WITH r AS (SELECT DISTINCT report_date, title FROM report),
f AS (SELECT report_date, title, count(*) AS n_followups, min(followup_at) AS first_followup_at
      FROM report_followup GROUP BY 1, 2)
SELECT r.report_date, r.title, f.n_followups, f.first_followup_at,
       CAST(f.first_followup_at::DATE - {_DUCK_START.format(c='r.report_date')} AS INTEGER) AS days_to_first
FROM r JOIN f ON f.report_date = r.report_date AND f.title = r.title
WHERE {_DUCK_START.format(c='r.report_date')} IS NOT NULL
"""


# --------------------------------------------------------------------------- report coverage

def coverage_by_leader(leader: DataFrame, finished: DataFrame, report: DataFrame) -> DataFrame:
    """Per leader: incidents of their finished operations, those with a final report, and
    the median days from an incident's last end to its first report from then on."""
    led = operation_rows(finished, "end_date", "leader_code", "leader_nr").groupBy("leader_code", "leader_nr", "incident_name").agg(
        F.max("end_date").alias("last_end")
    )
    dated = report.where(F.col("incident_name").isNotNull()).select("incident_name", lenient_date("report_date").alias("reported"))
    days = dated.distinct().groupBy("incident_name").agg(F.array_sort(F.collect_set("reported")).alias("days"))
    wait = F.datediff(F.array_min(F.filter("days", lambda d: d >= F.col("last_end"))), "last_end")
    totals = (
        led.join(days, "incident_name", "left")
        .groupBy(F.col("leader_code").alias("code"), F.col("leader_nr").alias("nr"))
        .agg(
            F.count(F.lit(1)).alias("n_incidents"), F.count("days").alias("n_reported"),
            F.median(wait).cast("double").alias("median_days"),
        )
    )
    out = leader.select("code", "nr").distinct().join(totals, ["code", "nr"], "left").na.fill(0, ["n_incidents", "n_reported"])
    share = F.when(F.col("n_incidents") > 0, F.col("n_reported") / F.col("n_incidents"))
    return out.select("code", "nr", "n_incidents", "n_reported", share.alias("reported_share"), "median_days")


def report_coverage_by_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return coverage_by_leader(t.leader, t.operation_finished, t.report)


REPORT_COVERAGE_BY_LEADER_SQL = OPERATIONS_SQL + """
, led AS (
  SELECT leader_code, leader_nr, incident_name,
         max(CASE WHEN regexp_full_match(trim(end_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN try_strptime(trim(end_date, ' '), '%Y-%m-%d')::DATE END) AS last_end
  FROM op_rows
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
  GROUP BY leader_code, leader_nr, incident_name
), told AS (
  SELECT DISTINCT incident_name, CASE WHEN regexp_full_match(trim(report_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                      THEN try_strptime(trim(report_date, ' '), '%Y-%m-%d')::DATE END AS d
  FROM report WHERE incident_name IS NOT NULL
), waits AS (
  SELECT led.*, EXISTS (SELECT 1 FROM told t WHERE t.incident_name = led.incident_name) AS reported,
         (SELECT min(t.d) FROM told t WHERE t.incident_name = led.incident_name AND t.d >= led.last_end) - last_end AS wait
  FROM led
)
SELECT l.code, l.nr, count(w.incident_name) AS n_incidents, count(*) FILTER (WHERE w.reported) AS n_reported,
       count(*) FILTER (WHERE w.reported) / nullif(count(w.incident_name), 0) AS reported_share, median(wait)::DOUBLE AS median_days
FROM (SELECT DISTINCT code, nr FROM leader) l LEFT JOIN waits w ON w.leader_code = l.code AND w.leader_nr = l.nr
GROUP BY l.code, l.nr
"""
