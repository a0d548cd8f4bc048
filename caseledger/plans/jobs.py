"""Registry jobs over one source folder: each runs and stores its work, then returns
the stored result read back.

Every job builds what it depends on first (parents before children), writes new
versions of the tables it changes, and never writes over a table it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.clustering import clustered_layout, with_file_numbers
from caseledger.plans.intake import OPERATION_KEY_TYPED, operation_checks
from caseledger.plans.loads import LOADED, Loads, load_counts
from caseledger.plans.registry import (
    BUILD_ORDER,
    Registry,
    latest_versions,
    merge_states,
    operation_states,
    raise_snapshot,
    refreshed_leaders,
    repaired_names,
    version_history,
)
from caseledger.sources.tables import OPERATION_IDENTITY, OPERATION_KEY, RAW_SCHEMAS


def _intake(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Registry(spark, source_dir).build(name)

    job.__name__ = f"{name}_intake"
    job.__doc__ = f"Load the {name.replace('_', ' ')} feed: accepted rows stored, rejects quarantined with reasons."
    return job


equipment_type_intake = _intake("equipment_type")
equipment_intake = _intake("equipment")
leader_intake = _intake("leader")
field_agent_intake = _intake("field_agent")
agent_equipment_intake = _intake("agent_equipment")
incident_intake = _intake("incident")
operation_finished_intake = _intake("operation_finished")
operation_ongoing_intake = _intake("operation_ongoing")
report_intake = _intake("report")


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table from its feed, parents first; accepted and rejected counts."""
    return Registry(spark, source_dir).rebuild()


def incremental_load(spark: SparkSession, source_dir: str, cut: str = "2025-01-01") -> DataFrame:
    """Load the feeds in two steps, rows entered before ``cut`` and then the others; rows stored by each."""
    reg = Registry(spark, source_dir)
    loads = Loads(reg, f"{cut}-{reg.store.stamp(source_dir)[:12]}")
    early = F.coalesce(F.col("entered_at") < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    for number, part in enumerate((early, ~early), 1):
        loads.load(number, {name: reg.feeds.get(name).where(part) for name in LOADED})
    return load_counts(loads, cut)


def incident_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who entered each accepted incident and when, as logged by the incident intake."""
    return Registry(spark, source_dir).incident_log()


def salary_raise(spark: SparkSession, source_dir: str, pct: float = 10, limit: int = 60000) -> DataFrame:
    """Raise accepted agents' salaries below ``limit`` by ``pct`` percent into a new snapshot."""
    reg = Registry(spark, source_dir)
    snapshot = raise_snapshot(reg.table("field_agent"), pct, limit)
    reg.store.write(snapshot, "field_agent_raised")
    return reg.store.read("field_agent_raised")


def salary_raise_log(spark: SparkSession, source_dir: str, pct: float = 10, limit: int = 60000) -> DataFrame:
    """Log a raise of all agents below the limit; the rows this raise adds to the stored log."""
    return Registry(spark, source_dir).log_raise(pct, limit)


def role_extract_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the objects the leader role may read under its folder; their row counts."""
    return Registry(spark, source_dir).publish_role("leader")


def role_extract_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the objects the field-agent role may read under its folder; their row counts."""
    return Registry(spark, source_dir).publish_role("agent")


def operations_by_end_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted finished operations ordered by end date, NULL ends first."""
    reg = Registry(spark, source_dir)
    rows = reg.table("operation_finished")
    return reg.layout("operation_finished_by_end", rows, [F.col("end_date").asc_nulls_first(), *OPERATION_KEY])


def incident_by_nr_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted incidents ordered by number."""
    reg = Registry(spark, source_dir)
    return reg.layout("incident_by_nr", reg.table("incident"), ["nr"])


def agent_info_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a narrow copy of agent details ordered by code, nr, speciality, competence."""
    reg = Registry(spark, source_dir)
    narrow = reg.table("field_agent").select("code", "nr", "speciality", "competence")
    return reg.layout("agent_info", narrow, ["code", "nr", "speciality", "competence"])


def _touched_months(df: DataFrame, col: str = "start_month") -> list[str]:
    """The months a batch touches, as partition folder values.

    This is one row per calendar month, so gathering it on the driver is bounded by the
    calendar, not by the data; it names the partitions a merge must read and rewrite.
    """
    return sorted(r[0].isoformat() for r in df.select(col).distinct().collect() if r[0] is not None)


STATES = "operation_state"


def merge_operation_states(reg: Registry, incoming: DataFrame) -> None:
    """Upsert operation states into the stored table, rewriting only the months touched."""
    incoming = incoming.withColumn("start_month", F.trunc("start_date", "month"))
    months = _touched_months(incoming)
    current = reg.store.read_parts(STATES, incoming.schema, months)
    reg.store.write_parts(merge_states(current, incoming), STATES, "start_month")


def operation_state_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current state of every operation: finished supersedes ongoing."""
    reg = Registry(spark, source_dir)
    incoming = operation_states(reg.table("operation_ongoing"), reg.table("operation_finished"))
    merge_operation_states(reg, incoming)
    schema = incoming.withColumn("start_month", F.trunc("start_date", "month")).schema
    return reg.store.read_parts(STATES, schema).drop("start_month")


def leader_stats_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the leader table's statistics columns with values from accepted operations."""
    reg = Registry(spark, source_dir)
    refreshed = refreshed_leaders(reg.table("leader"), reg.table("operation_finished"))
    reg.store.write(refreshed, "leader")
    return reg.store.read("leader")


VERSIONS, CURRENT = "operation_versions", "operation_finished_current"
VERSION_KEY = list(OPERATION_KEY_TYPED)


def upsert_corrections(reg: Registry, batch: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Merge a batch of finished rows into the stored table by eight-column key.

    Valid rows are kept once each (distinct) in a versions table partitioned by start
    month; the current table keeps, per key, the latest entered row and the number of
    distinct versions.  Only the months the batch touches are read and rewritten, and
    merging the same rows again, or batches in another order, gives the same table.
    """
    raw_cols = [f.name for f in RAW_SCHEMAS["operation_finished"].fields]
    valid, rejected = operation_checks(batch, parents, has_success=True, stage=True)
    rows = valid.select(*raw_cols, "start_d", "end_d").withColumn("start_month", F.trunc("start_d", "month"))
    months = _touched_months(rows)
    stored = reg.store.read_parts(VERSIONS, rows.schema, months)
    # Rows are laid out for their table first and grouped where they lie, so each step moves them once.
    versions = reg.store.by_part(stored.unionByName(rows), "start_month")
    reg.store.write_parts(versions.distinct(), VERSIONS, "start_month")
    touched = reg.store.by_part(reg.store.read_parts(VERSIONS, rows.schema, months), "start_month", VERSION_KEY)
    reg.store.write_parts(latest_versions(touched, "start_month", reg.store.SPREAD), CURRENT, "start_month")
    reg.store.write(rejected, "quarantine_operation_corrections")


def operation_correction_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the finished feed as corrections: per key the latest entered row wins."""
    reg = Registry(spark, source_dir)
    parents = {p: reg.table(p) for p in ("incident", "leader", "field_agent", "equipment")}
    raw = reg.feeds.operation_finished
    upsert_corrections(reg, raw, parents)
    probe = operation_checks(raw.limit(0), parents, has_success=True)[0]
    schema = latest_versions(probe).withColumn("start_month", F.trunc("start_date", "month")).schema
    return reg.store.read_parts(CURRENT, schema).drop("start_month")


def operation_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each finished operation row with the time it was valid."""
    reg = Registry(spark, source_dir)
    parents = {p: reg.table(p) for p in ("incident", "leader", "field_agent", "equipment")}
    valid, rejected = operation_checks(reg.feeds.operation_finished, parents, has_success=True, stage=True)
    reg.store.write(version_history(valid, valid.count()), "operation_history")
    reg.store.write(rejected, "quarantine_operation_history")
    return reg.store.read("operation_history")


def current_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished operations in their current version, with the columns that their intake gives."""
    columns = [f.name for f in RAW_SCHEMAS["operation_finished"].fields if f.name != "entered_at"]
    return operation_version_history(spark, source_dir).where("valid_to IS NULL").select(*columns)


def operations_clustered_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store current finished operations so that lookups by end date, incident and agent all skip most files."""
    reg = Registry(spark, source_dir)
    current = current_operations(spark, source_dir)
    table = "layouts/operations_clustered"
    clustered_layout(current, [["end_date"], ["incident_name"], ["agent_code", "agent_nr"]], reg.store.new_version_path(table))
    return with_file_numbers(reg.store.read(table))


def operation_teams_and_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split operation rows into agents and equipment in operations; each operation with both."""
    reg = Registry(spark, source_dir)
    incidents = reg.table("incident").select(F.col("name").alias("incident_name"), F.col("nr").alias("incident_nr"))
    rows = reg.table("operation_finished")
    operation = [*OPERATION_IDENTITY, "incident_nr"]

    def listed(table: str, code: str, nr: str, name: str, fields: tuple[str, str]) -> DataFrame:
        members = rows.select(*OPERATION_IDENTITY, code, nr).distinct().join(incidents, "incident_name")
        reg.store.write(members.select(*operation, code, nr), table)
        entry = F.struct(F.col(code).alias(fields[0]), F.col(nr).alias(fields[1]))
        return reg.store.read(table).groupBy(*operation).agg(F.array_sort(F.collect_list(entry)).alias(name))

    agents = listed("agents_in_operations", "agent_code", "agent_nr", "agents", ("code", "nr"))
    equipment = listed("equipment_in_operations", "equipment_name", "equipment_nr", "equipment", ("name", "nr"))
    return agents.join(equipment, operation).select(*operation, "agents", "equipment")


def incident_reference_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the feeds with incident names mended that miss by case or trailing spaces; the names mended."""
    reg = Registry(spark, source_dir)
    tables = {t: reg.feeds.get(t) for t in ("operation_finished", "operation_ongoing", "report", "observation")}
    reg.store.write(repaired_names(reg.table("incident"), tables), "repaired_names")
    repaired = reg.store.read("repaired_names")
    for name, rows in tables.items():
        mended = repaired.where(F.col("table_name") == name).select("incident_name", "accepted_name")
        whole = rows.join(mended, "incident_name", "left").withColumn("incident_name", F.coalesce("accepted_name", "incident_name"))
        reg.store.write(whole.select(*rows.columns), f"repaired/{name}")
    return repaired


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows refused by each intake, per table and reason (a row may give several reasons)."""
    reg = Registry(spark, source_dir)
    parts = []
    for name in BUILD_ORDER:
        q = reg.quarantine(name)
        parts.append(q.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def intake_warnings_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows that break a declared soft rule, per table and rule."""
    reg = Registry(spark, source_dir)
    parts = []
    for name in BUILD_ORDER:
        reg.table(name)
        w = reg.store.read(f"warnings_{name}")
        parts.append(w.select(F.lit(name).alias("table_name"), "rule"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))
