"""Role views, joins, unions and ordered listings of the registry.

Views are lazy projections that keep duplicates, so Catalyst prunes their scans to the
columns they show.  Ordered listings number their rows with a distributed position
rather than a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.dates import clamp_end_date, is_clamped, lenient_date
from caseledger.operators.expand import key_product
from caseledger.operators.ordering import with_positions
from caseledger.sources.tables import RAW_SCHEMAS, Tables

_DUCK_DATE = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime(trim({c}, ' '), '%Y-%m-%d')::DATE END"
)


def duck_date(col: str) -> str:
    return _DUCK_DATE.format(c=col)


# --------------------------------------------------------------------------- role views

def leader_stats_of(leader: DataFrame) -> DataFrame:
    """What the leader role sees of leaders: the letter and the statistics columns."""
    return leader.select("code", "successes", "operations", "success_share")


def leader_stats_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return leader_stats_of(Tables(spark, source_dir).leader)


LEADER_STATS_VIEW_SQL = "SELECT code, successes, operations, success_share FROM leader"


def leader_names_of(leader: DataFrame) -> DataFrame:
    """What field agents see of leaders: code letters only, duplicates kept."""
    return leader.select("code")


def leader_names_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return leader_names_of(Tables(spark, source_dir).leader)


LEADER_NAMES_VIEW_SQL = "SELECT code FROM leader"


def operation_history_of(finished: DataFrame) -> DataFrame:
    """Finished operations without the agent and equipment columns, dates read."""
    return finished.select(
        "code_name",
        "op_type",
        lenient_date("start_date").alias("start_date"),
        "incident_name",
        lenient_date("end_date").alias("end_date"),
        "success",
        "leader_code",
    )


def operation_history_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return operation_history_of(Tables(spark, source_dir).operation_finished)


OPERATION_HISTORY_VIEW_SQL = f"""
SELECT code_name, op_type, {duck_date('start_date')} AS start_date, incident_name,
       {duck_date('end_date')} AS end_date, success, leader_code
FROM operation_finished
"""


def below_salary_limit(field_agent: DataFrame, limit: int = 60000) -> DataFrame:
    """Agents whose salary is strictly below ``limit``: the rows a raise would touch."""
    return field_agent.where(F.col("salary") < limit).select("code", "nr", "salary")


def agents_below_salary_limit(spark: SparkSession, source_dir: str, limit: int = 60000) -> DataFrame:
    return below_salary_limit(Tables(spark, source_dir).field_agent, limit)


AGENTS_BELOW_SALARY_LIMIT_SQL = "SELECT code, nr, salary FROM field_agent WHERE salary < 60000"


def own_rows(agent_equipment: DataFrame, field_agent: DataFrame) -> DataFrame:
    """Each field agent (a user) sees exactly the favourite-equipment rows of their key."""
    users = field_agent.select(F.col("code").alias("user_code"), F.col("nr").alias("user_nr")).distinct()
    joined = users.join(
        agent_equipment,
        (users["user_code"] == agent_equipment["agent_code"]) & (users["user_nr"] == agent_equipment["agent_nr"]),
        "inner",
    )
    return joined.select("user_code", "user_nr", "equipment_name", "equipment_nr")


def own_equipment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return own_rows(t.agent_equipment, t.field_agent)


OWN_EQUIPMENT_ROWS_SQL = """
SELECT u.code AS user_code, u.nr AS user_nr, e.equipment_name, e.equipment_nr
FROM (SELECT DISTINCT code, nr FROM field_agent) u
JOIN agent_equipment e ON e.agent_code = u.code AND e.agent_nr = u.nr
"""


# --------------------------------------------------------------------------- joins

def incident_history(incident: DataFrame, finished: DataFrame) -> DataFrame:
    """Each incident row paired with every finished row naming it, key columns only."""
    return key_product(incident, "name", finished, "incident_name")


def incident_history_join(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return incident_history(t.incident, t.operation_finished)


INCIDENT_HISTORY_JOIN_SQL = """
SELECT i.name, f.incident_name FROM incident i, operation_finished f WHERE i.name = f.incident_name
"""


def favourite_equipment(agent_equipment: DataFrame, equipment: DataFrame, field_agent: DataFrame) -> DataFrame:
    ae, e, a = agent_equipment.alias("ae"), equipment.alias("e"), field_agent.alias("a")
    joined = ae.join(
        e, (F.col("ae.equipment_name") == F.col("e.name")) & (F.col("ae.equipment_nr") == F.col("e.nr"))
    ).join(a, (F.col("ae.agent_code") == F.col("a.code")) & (F.col("ae.agent_nr") == F.col("a.nr")))
    return joined.select(
        F.col("ae.agent_code").alias("agent_code"),
        F.col("ae.agent_nr").alias("agent_nr"),
        F.col("a.speciality").alias("speciality"),
        F.col("a.competence").alias("competence"),
        F.col("ae.equipment_name").alias("equipment_name"),
        F.col("ae.equipment_nr").alias("equipment_nr"),
        F.col("e.description").alias("description"),
    )


def agent_favourite_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return favourite_equipment(t.agent_equipment, t.equipment, t.field_agent)


AGENT_FAVOURITE_EQUIPMENT_SQL = """
SELECT ae.agent_code, ae.agent_nr, a.speciality, a.competence, ae.equipment_name, ae.equipment_nr, e.description
FROM agent_equipment ae
JOIN equipment e ON e.name = ae.equipment_name AND e.nr = ae.equipment_nr
JOIN field_agent a ON a.code = ae.agent_code AND a.nr = ae.agent_nr
"""


def type_lookup(equipment_type: DataFrame) -> DataFrame:
    """The lookup table of type attributes: distinct (type_code, ordinal, type_name)."""
    return equipment_type.select("type_code", "ordinal", "type_name").distinct()


def with_type_names(equipment: DataFrame, lookup: DataFrame) -> DataFrame:
    e, lk = equipment.alias("e"), lookup.alias("lk")
    joined = e.join(
        lk, (F.col("e.type_code") == F.col("lk.type_code")) & (F.col("e.ordinal") == F.col("lk.ordinal")), "left"
    )
    return joined.select("e.name", "e.nr", "e.type_code", "e.ordinal", "lk.type_name")


def equipment_type_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return with_type_names(t.equipment, type_lookup(t.equipment_type))


EQUIPMENT_TYPE_LOOKUP_SQL = """
SELECT e.name, e.nr, e.type_code, e.ordinal, lk.type_name
FROM equipment e
LEFT JOIN (SELECT DISTINCT type_code, ordinal, type_name FROM equipment_type) lk
  ON lk.type_code = e.type_code AND lk.ordinal = e.ordinal
"""


# --------------------------------------------------------------------------- unions

def agents_supertype(leader: DataFrame, field_agent: DataFrame) -> DataFrame:
    """Leaders and field agents in one table with a role column."""
    cols = ["code", "nr", "salary", "first_name", "last_name"]
    leaders = leader.select(F.lit("leader").alias("role"), *cols)
    agents = field_agent.select(F.lit("agent").alias("role"), *cols, "competence", "speciality")
    return leaders.unionByName(agents, allowMissingColumns=True)


def all_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return agents_supertype(t.leader, t.field_agent)


ALL_AGENTS_SQL = """
SELECT 'leader' AS role, code, nr, salary, first_name, last_name, NULL::VARCHAR AS competence,
       NULL::VARCHAR AS speciality FROM leader
UNION ALL
SELECT 'agent', code, nr, salary, first_name, last_name, competence, speciality FROM field_agent
"""


def operations_whole(ongoing: DataFrame, finished: DataFrame) -> DataFrame:
    """Ongoing and finished rows in one table with a state column."""
    cols = [f.name for f in RAW_SCHEMAS["operation_finished"].fields]
    on = ongoing.select(F.lit("ongoing").alias("state"), *[c for c in cols if c != "success"])
    fin = finished.select(F.lit("finished").alias("state"), *cols)
    return on.unionByName(fin, allowMissingColumns=True).select("state", *cols)


def all_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return operations_whole(t.operation_ongoing, t.operation_finished)


ALL_OPERATIONS_SQL = """
SELECT 'ongoing' AS state, code_name, op_type, start_date, end_date, incident_name, NULL::INTEGER AS success,
       leader_code, leader_nr, equipment_name, equipment_nr, agent_code, agent_nr, entered_at
FROM operation_ongoing
UNION ALL
SELECT 'finished', code_name, op_type, start_date, end_date, incident_name, success,
       leader_code, leader_nr, equipment_name, equipment_nr, agent_code, agent_nr, entered_at
FROM operation_finished
"""


# --------------------------------------------------------------------------- dates

def read_date_texts(finished: DataFrame, ongoing: DataFrame, report: DataFrame, followup: DataFrame) -> DataFrame:
    """Every distinct date text of the feeds, read leniently."""
    texts = (
        finished.select(F.col("start_date").alias("date_text"))
        .unionByName(finished.select(F.col("end_date").alias("date_text")))
        .unionByName(ongoing.select(F.col("start_date").alias("date_text")))
        .unionByName(ongoing.select(F.col("end_date").alias("date_text")))
        .unionByName(report.select(F.col("report_date").alias("date_text")))
        .unionByName(followup.select(F.col("report_date").alias("date_text")))
    )
    distinct = texts.where(F.col("date_text").isNotNull()).distinct()
    parsed = lenient_date("date_text")
    return distinct.select("date_text", parsed.alias("parsed_date"), parsed.isNotNull().alias("readable"))


def lenient_operation_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return read_date_texts(t.operation_finished, t.operation_ongoing, t.report, t.report_followup)


LENIENT_OPERATION_DATES_SQL = f"""
WITH t AS (
  SELECT start_date AS date_text FROM operation_finished UNION SELECT end_date FROM operation_finished
  UNION SELECT start_date FROM operation_ongoing UNION SELECT end_date FROM operation_ongoing
  UNION SELECT report_date FROM report UNION SELECT report_date FROM report_followup
)
SELECT date_text, {duck_date('date_text')} AS parsed_date, {duck_date('date_text')} IS NOT NULL AS readable
FROM t WHERE date_text IS NOT NULL
"""


def clamped_dates(finished: DataFrame, weeks: int = 5) -> DataFrame:
    """End dates as the insert repair sets them, beside a true 35-day cap flag."""
    d = finished.select(
        "code_name", "op_type", "incident_name", "agent_code", "agent_nr", "equipment_name", "equipment_nr",
        "entered_at",
        lenient_date("start_date").alias("start_date"),
        lenient_date("end_date").alias("end_given"),
    ).where(F.col("start_date").isNotNull())
    return d.select(
        "*",
        clamp_end_date("start_date", "end_given", weeks).alias("end_date"),
        is_clamped("start_date", "end_given", weeks).alias("clamped"),
        F.coalesce(F.datediff("end_given", "start_date") > 7 * weeks, F.lit(False)).alias("over_35_days"),
    )


def clamped_operation_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return clamped_dates(Tables(spark, source_dir).operation_finished)


CLAMPED_OPERATION_DATES_SQL = f"""
WITH d AS (
  SELECT code_name, op_type, incident_name, agent_code, agent_nr, equipment_name, equipment_nr, entered_at,
         {duck_date('start_date')} AS start_date, {duck_date('end_date')} AS end_given
  FROM operation_finished
), w AS (
  SELECT *, CAST(strftime(start_date, '%U') AS INTEGER) AS ws, CAST(strftime(end_given, '%U') AS INTEGER) AS we
  FROM d WHERE start_date IS NOT NULL
)
SELECT code_name, op_type, incident_name, agent_code, agent_nr, equipment_name, equipment_nr, entered_at,
       start_date, end_given,
       CASE WHEN end_given IS NOT NULL AND we - ws > 5 THEN start_date + 35 ELSE end_given END AS end_date,
       coalesce(end_given IS NOT NULL AND we - ws > 5, false) AS clamped,
       coalesce(end_given - start_date > 35, false) AS over_35_days
FROM w
"""


# --------------------------------------------------------------------------- ordered listings

def by_competence(field_agent: DataFrame) -> DataFrame:
    """Agents ordered by competence as written, then code, nr and speciality."""
    rows = field_agent.select("code", "nr", "speciality", "competence")
    order = [F.col(c).asc_nulls_first() for c in ("competence", "code", "nr", "speciality")]
    return with_positions(rows, order)


def agents_by_competence(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_competence(Tables(spark, source_dir).field_agent)


AGENTS_BY_COMPETENCE_SQL = """
SELECT row_number() OVER (ORDER BY competence NULLS FIRST, code NULLS FIRST, nr NULLS FIRST,
                          speciality NULLS FIRST) AS row_position, code, nr, speciality, competence
FROM field_agent
"""

_END_ORDER = (
    "end_date", "entered_at", "code_name", "op_type", "incident_name", "agent_code", "agent_nr",
    "equipment_name", "equipment_nr", "start_date", "success",
)


def by_end_date(finished: DataFrame) -> DataFrame:
    """Finished rows ordered by end date, missing ends first, then by entry and key."""
    rows = finished.select(
        lenient_date("end_date").alias("end_date"), "entered_at", "code_name", "op_type", "incident_name",
        "agent_code", "agent_nr", "equipment_name", "equipment_nr",
        lenient_date("start_date").alias("start_date"), "success",
    )
    return with_positions(rows, [F.col(c).asc_nulls_first() for c in _END_ORDER])


def operations_by_end_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_end_date(Tables(spark, source_dir).operation_finished)


OPERATIONS_BY_END_DATE_SQL = f"""
WITH d AS (
  SELECT {duck_date('end_date')} AS end_date, entered_at, code_name, op_type, incident_name, agent_code, agent_nr,
         equipment_name, equipment_nr, {duck_date('start_date')} AS start_date, success
  FROM operation_finished
)
SELECT row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in _END_ORDER)}) AS row_position, *
FROM d
"""
