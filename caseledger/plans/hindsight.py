"""Reports beside what was known of their operations when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.intake import split_valid
from caseledger.plans.intake import ACCEPTED_TABLES_SQL, DATED_FEEDS, OPERATION_VERSION_HISTORY_SQL
from caseledger.plans.jobs import operation_version_history
from caseledger.plans.registry import PARENTS, Registry

SHARED = ("incident_name", "agent_code", "agent_nr", "leader_code", "leader_nr")  # what ties a version to a report
VERSION = ("code_name", "op_type", "start_date", "equipment_name", "equipment_nr", "version_nr", "end_date", "success")


def entered_reports(valid: DataFrame) -> DataFrame:
    """One row per report with the time of its accepted row: the earliest, of equals the smallest values."""
    smallest = F.struct(*[part for c in ("entered_at", "n_lines", *SHARED) for part in (F.col(c).isNull(), F.col(c))])
    row = F.min_by(F.struct("entered_at", *SHARED), smallest).alias("row")
    found = valid.groupBy(F.col("date_d").alias("report_date"), "title").agg(row).select("report_date", "title", "row.*")
    return found.withColumns({c: F.col(c).cast("tinyint") for c in ("agent_nr", "leader_nr")})


def known_then(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Each report with the versions of its operation rows that held when it was entered.

    The join runs on incident, agent and leader together, so a busy agent or a large incident
    alone makes no large group; of each operation row at most one version holds at a time.
    """
    r, v = reports.alias("r"), versions.alias("v")
    held = (F.col("v.valid_from") <= F.col("r.entered_at")) & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col("r.entered_at")))
    for c in SHARED:
        held = held & (F.col(f"r.{c}") == F.col(f"v.{c}"))
    changed = F.when(F.col("v.code_name").isNotNull(), F.col("v.valid_to").isNotNull())
    columns = [f"r.{c}" for c in ("report_date", "title", "entered_at", "incident_name", "agent_code", "agent_nr")]
    return r.join(v, held, "left").select(*columns, *[f"v.{c}" for c in VERSION], changed.alias("changed_since"))


def reports_as_known_then(spark: SparkSession, source_dir: str) -> DataFrame:
    reg = Registry(spark, source_dir)
    valid, _ = split_valid(*DATED_FEEDS["report"].rules(reg.feeds.report, {p: reg.table(p) for p in PARENTS["report"]}))
    return known_then(entered_reports(valid), operation_version_history(spark, source_dir))


REPORTS_AS_KNOWN_THEN_SQL = f"""
WITH history AS ({OPERATION_VERSION_HISTORY_SQL}), accepted AS (
  {ACCEPTED_TABLES_SQL}
  SELECT date_d AS report_date, title, entered_at, incident_name, agent_code, agent_nr, leader_code, leader_nr FROM rp_valid
  QUALIFY row_number() OVER (PARTITION BY date_d, title ORDER BY entered_at, n_lines NULLS LAST, incident_name NULLS LAST,
    agent_code NULLS LAST, agent_nr NULLS LAST, leader_code NULLS LAST, leader_nr NULLS LAST) = 1
)
SELECT r.report_date, r.title, r.entered_at, r.incident_name, r.agent_code, r.agent_nr, h.code_name, h.op_type, h.start_date,
       h.equipment_name, h.equipment_nr, h.version_nr, h.end_date, h.success,
       CASE WHEN h.code_name IS NOT NULL THEN h.valid_to IS NOT NULL END AS changed_since
FROM accepted r LEFT JOIN history h
  ON h.incident_name = r.incident_name AND h.agent_code = r.agent_code AND h.agent_nr = r.agent_nr
 AND h.leader_code = r.leader_code AND h.leader_nr = r.leader_nr
 AND h.valid_from <= r.entered_at AND coalesce(h.valid_to > r.entered_at, true)
"""
