"""The stored registry: intakes run parents first, and the jobs that publish, lay out,
adjust and merge the accepted tables.

``Registry(spark, source_dir)`` reads the raw feeds of one folder and keeps its tables
in a ``TableStore`` under the shared folder of the session (see
``caseledger.session.store_dir``).  Every write makes a new version of a table, so a
job can read a table and replace it in one plan, and a rerun on the same feeds leaves
the same current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.functions.numbers import scale_to_int
from caseledger.functions.text import fold_case_rtrim
from caseledger.operators.intake import IntakeResult
from caseledger.operators.ordering import sorted_layout
from caseledger.operators.rules import insert_by_name, session_stamp
from caseledger.plans import intake as rules
from caseledger.plans.stats import leader_stats
from caseledger.plans.views import incident_history, leader_names_of, leader_stats_of
from caseledger.session import enough_tasks, store_dir
from caseledger.sources.storage import TableStore
from caseledger.sources.tables import OPERATION_IDENTITY, OPERATION_KEY, Tables, table_path

# Intake order of a full rebuild: every table after the tables it refers to.
BUILD_ORDER = (
    "equipment_type",
    "equipment",
    "leader",
    "field_agent",
    "agent_equipment",
    "incident",
    "operation_finished",
    "operation_ongoing",
    "report",
)

PARENTS = {
    "equipment_type": (),
    "equipment": ("equipment_type",),
    "leader": (),
    "field_agent": (),
    "agent_equipment": ("equipment", "field_agent"),
    "incident": (),
    "operation_finished": ("incident", "leader", "field_agent", "equipment"),
    "operation_ongoing": ("incident", "leader", "field_agent", "equipment"),
    "report": ("incident", "leader", "field_agent"),
}

INCIDENT_LOG = "incident_log"
INCIDENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("nr", T.LongType()),
        T.StructField("place", T.StringType()),
    ]
)

RAISE_LOG = "salary_raise_log"
RAISE_LOG_SCHEMA = (
    "raised_by string, raised_at timestamp_ntz, pct tinyint, salary_limit int, code string, nr tinyint, "
    "salary_before int, salary_after int"
)

# What each role may read, as granted by the registry.
ROLE_GRANTS = {
    "leader": (
        "field_agent", "operation_ongoing", "operation_finished", "incident", "report",
        "equipment", "equipment_type", "agent_equipment", "leader_stats_view",
    ),
    "agent": ("leader_names_view", "operation_history_view", "incident_history_join", "report"),
}


class Registry:
    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.feeds = Tables(spark, source_dir)
        self.store = TableStore(spark, root or store_dir(spark, source_dir))
        self._built: set[str] = set()

    # ------------------------------------------------------------------ intake
    def _run(self, name: str) -> IntakeResult:
        raw = self.feeds.get(name)
        parents = {p: self.store.read(p) for p in PARENTS[name]}
        if name == "equipment_type":
            return rules.equipment_type_batch(raw)
        if name == "equipment":
            return rules.equipment_batch(raw, parents["equipment_type"])
        if name == "leader":
            return rules.leader_batch(raw)
        if name == "field_agent":
            return rules.field_agent_batch(raw)
        if name == "agent_equipment":
            return rules.agent_equipment_batch(raw, parents["equipment"], parents["field_agent"])
        if name == "operation_finished":
            return rules.operation_batch(raw, parents, finished=True)
        if name == "operation_ongoing":
            return rules.operation_batch(raw, parents, finished=False)
        if name == "report":
            return rules.report_batch(raw, parents)
        raise KeyError(name)

    def _stamp(self, name: str) -> str:
        """What the stored table depends on: its feed's files and those of its parents."""
        return "-".join(self.store.stamp(table_path(self.source_dir, n))[:12] for n in sorted({name, *self._ancestors(name)}))

    def _ancestors(self, name: str) -> set[str]:
        return {a for p in PARENTS[name] for a in (p, *self._ancestors(p))}

    def table(self, name: str) -> DataFrame:
        """The stored table, as later jobs left it; its intake runs only if a feed has changed."""
        if name in self._built or self.store.exists(f"stamps/{name}/{self._stamp(name)}"):
            return self.store.read(name)
        return self.build(name)

    def build(self, name: str) -> DataFrame:
        """Run the intake of ``name`` once in this run, on current parents; return its table."""
        if name not in self._built:
            for parent in PARENTS[name]:
                self.table(parent)
            if name == "incident":
                result, log = rules.incident_batch(self.feeds.incident)
            else:
                result, log = self._run(name), None
            # The accepted table is written first, the quarantine and warnings beside it.
            self.store.write(result.accepted, name)
            self.store.write(result.rejected, f"quarantine_{name}")
            self.store.write(result.warnings, f"warnings_{name}")
            if log is not None:
                self.store.append_missing(log, INCIDENT_LOG, "name")
            self.store.write(self.spark.range(1), f"stamps/{name}/{self._stamp(name)}")
            self._built.add(name)
        return self.store.read(name)

    def quarantine(self, name: str) -> DataFrame:
        self.table(name)
        return self.store.read(f"quarantine_{name}")

    def incident_log(self) -> DataFrame:
        self.table("incident")
        return self.store.read_loads(INCIDENT_LOG, INCIDENT_LOG_SCHEMA)

    def rebuild(self) -> DataFrame:
        """Run every intake in order and report accepted and rejected rows per table."""
        parts = []
        for name in BUILD_ORDER:
            accepted = self.build(name)
            rejected = self.store.read(f"quarantine_{name}")
            parts.append(accepted.select(F.lit(name).alias("table_name"), F.lit(1).alias("a"), F.lit(0).alias("r")))
            parts.append(rejected.select(F.lit(name).alias("table_name"), F.lit(0).alias("a"), F.lit(1).alias("r")))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = union.groupBy("table_name").agg(
            F.sum("a").cast("bigint").alias("accepted_rows"), F.sum("r").cast("bigint").alias("rejected_rows")
        )
        names = self.spark.createDataFrame([(n,) for n in BUILD_ORDER], "table_name string")
        out = names.join(counts, "table_name", "left")
        return out.select(
            "table_name",
            F.coalesce("accepted_rows", F.lit(0)).cast("bigint").alias("accepted_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        )

    def log_raise(self, pct: float, limit: int) -> DataFrame:
        """Append a raise to the log, columns placed by name, and return its own rows."""
        log = self.spark.createDataFrame([], RAISE_LOG_SCHEMA)
        path = self.store.append(insert_by_name(log, raise_log(self.table("field_agent"), pct, limit)), RAISE_LOG)
        return self.spark.read.schema(log.schema).parquet(path)

    # ------------------------------------------------------------------ publishing
    def role_objects(self, role: str) -> dict[str, DataFrame]:
        objects = {}
        for obj in ROLE_GRANTS[role]:
            if obj == "leader_stats_view":
                objects[obj] = leader_stats_of(self.table("leader"))
            elif obj == "leader_names_view":
                objects[obj] = leader_names_of(self.table("leader"))
            elif obj == "operation_history_view":
                objects[obj] = self.table("operation_finished").select(
                    "code_name", "op_type", "start_date", "incident_name", "end_date", "success", "leader_code"
                )
            elif obj == "incident_history_join":
                objects[obj] = incident_history(self.table("incident"), self.table("operation_finished"))
            else:
                objects[obj] = self.table(obj)
        return objects

    def publish_role(self, role: str) -> DataFrame:
        """Write each object the role may read under the role's folder; count what was written."""
        for name in BUILD_ORDER:
            self.table(name)
        parts = []
        for obj, df in self.role_objects(role).items():
            table = f"roles/{role}/{obj}"
            self.store.write(df, table)
            parts.append(
                self.store.read(table).select(F.lit(role).alias("role"), F.lit(obj).alias("object_name"))
            )
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counted = union.groupBy("role", "object_name").agg(F.count(F.lit(1)).alias("n_rows"))
        names = self.spark.createDataFrame(
            [(role, o) for o in ROLE_GRANTS[role]], "role string, object_name string"
        )
        out = names.join(counted, ["role", "object_name"], "left")
        return out.select("role", "object_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))

    # ------------------------------------------------------------------ layouts
    def layout(self, name: str, df: DataFrame, cols: list) -> DataFrame:
        table = f"layouts/{name}"
        sorted_layout(df, cols, self.store.new_version_path(table))
        return self.store.read(table)


# --------------------------------------------------------------------------- adjustments

def percent_raise(df: DataFrame, col: str, pct: float, limit: int) -> DataFrame:
    """Raise ``col`` by ``pct`` percent where it is strictly below ``limit``.

    Rounds once, halves away from zero; other rows keep their value and a NULL stays
    NULL.  Applying it to its own output compounds the raise.
    """
    raised = F.when(F.col(col) < limit, scale_to_int(col, pct)).otherwise(F.col(col))
    return df.withColumn(col, raised)


def raise_snapshot(agents: DataFrame, pct: float = 10, limit: int = 60000) -> DataFrame:
    before = agents.select("code", "nr", F.col("salary").alias("salary_before"), F.col("salary"))
    return percent_raise(before, "salary", pct, limit)


def raise_log(agents: DataFrame, pct: float, limit: int) -> DataFrame:
    """One row per agent a raise touches: who ran it and when, its terms, and both salaries."""
    user, at = session_stamp()
    touched = raise_snapshot(agents, pct, limit).where(F.col("salary_before") < limit)
    return touched.select(
        user.alias("raised_by"), at.alias("raised_at"), F.lit(pct).cast("tinyint").alias("pct"),
        F.lit(limit).cast("int").alias("salary_limit"), "code", "nr",
        F.col("salary_before").cast("int").alias("salary_before"), F.col("salary").cast("int").alias("salary_after"),
    )


def refreshed_leaders(leaders: DataFrame, finished: DataFrame) -> DataFrame:
    """Accepted leaders with their statistics recomputed from accepted finished rows."""
    # Accepted rows are typed, so the lenient reader sees ISO dates it reads unchanged.
    as_feed = finished.withColumn("start_date", F.col("start_date").cast("string"))
    stats = leader_stats(leaders, as_feed)
    joined = leaders.join(stats.select("code", "nr", "n_operations", "n_successful", "success_share").alias("s"),
                          ["code", "nr"], "left")
    return joined.select(
        "code", "nr", "salary", "first_name", "last_name",
        F.col("n_successful").cast("int").alias("successes"),
        F.col("n_operations").cast("int").alias("operations"),
        F.col("s.success_share").cast("decimal(3,2)").alias("success_share"),
    )


def operation_states(ongoing: DataFrame, finished: DataFrame) -> DataFrame:
    """One row per operation identity; finished rows supersede ongoing ones."""
    ident = list(OPERATION_IDENTITY)

    def summarize(df: DataFrame, state: str, with_success: bool) -> DataFrame:
        aggs = [
            F.max("end_date").alias("end_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("agent_code", "agent_nr").alias("n_agents"),
        ]
        aggs.append(F.min("success").cast("tinyint").alias("success") if with_success
                    else F.lit(None).cast("tinyint").alias("success"))
        return df.groupBy(*ident).agg(*aggs).withColumn("state", F.lit(state))

    fin = summarize(finished, "finished", True)
    ong = summarize(ongoing, "ongoing", False).join(fin.select(*ident), ident, "left_anti")
    cols = [*ident, "state", "end_date", "n_rows", "n_agents", "success"]
    return fin.select(*cols).unionByName(ong.select(*cols))


def merge_states(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert operation states by identity: finished wins over ongoing, and within the
    same state the incoming row replaces the stored one."""
    if current is None:
        return incoming
    ident = list(OPERATION_IDENTITY)
    both = current.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    rank = F.when(F.col("state") == "finished", 1).otherwise(0)
    w = Window.partitionBy(*ident).orderBy(rank.desc(), F.col("_new").desc())
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_new")


def latest_versions(versions: DataFrame, *placed: str) -> DataFrame:
    """Per eight-column key: the latest entered row's values and its number of versions.

    ``versions`` holds distinct rows; columns that follow from the key may be ``placed`` before it.

    Ties on entered_at go to the larger success (NULL last), then the later end date.
    ``max_by`` keeps one winner per key while combining map-side, so a key's rows are
    never gathered.
    """
    key = [c if c != "start_date" else "start_d" for c in OPERATION_KEY]
    order = F.struct(
        F.col("entered_at"),
        F.col("success").isNotNull(),
        F.col("success"),
        F.col("end_d"),
        F.col("leader_code"),
        F.col("leader_nr"),
    )
    winner = F.struct(
        F.col("end_d").alias("end_date"),
        F.col("success").cast("tinyint").alias("success"),
        F.col("leader_code"),
        F.col("leader_nr").cast("tinyint").alias("leader_nr"),
        F.col("entered_at"),
    )
    agg = versions.groupBy(*placed, *key).agg(F.max_by(winner, order).alias("w"), F.count(F.lit(1)).alias("n_versions"))
    return agg.select(
        *placed,
        "code_name", "op_type", F.col("start_d").alias("start_date"), "incident_name", "equipment_name",
        F.col("equipment_nr").cast("smallint").alias("equipment_nr"), "agent_code",
        F.col("agent_nr").cast("tinyint").alias("agent_nr"),
        "w.end_date", "w.success", "w.leader_code", "w.leader_nr", "w.entered_at", "n_versions",
    )


VERSION_VALUES = ("end_date", "success", "leader_code", "leader_nr")


def version_history(valid: DataFrame, n_rows: int = 0) -> DataFrame:
    """Every version of each eight-column key with the time from which and to which it held.

    ``valid`` holds checked rows with their read start (``start_d``) and repaired end
    (``end_d``).  Of rows entered at the same time the largest values count, NULLs last.  A
    row opens a version where its values differ from those entered before it.
    """
    key = [c if c != "start_date" else "start_d" for c in OPERATION_KEY]
    values = F.struct(
        F.col("success").cast("tinyint").alias("success"), F.col("end_d").alias("end_date"), "leader_code",
        F.col("leader_nr").cast("tinyint").alias("leader_nr"),
    )
    # Rows of an operation meet at once, so that neither the grouping nor the windows move them again.
    place = ["start_d", *[c for c in OPERATION_IDENTITY if c != "start_date"]]
    together = valid.select(*key, "entered_at", values.alias("v")).repartition(*enough_tasks(valid.sparkSession, n_rows), *place)
    entered = together.groupBy(*key, "entered_at").agg(F.max("v").alias("v"))
    w = Window.partitionBy(*key).orderBy("entered_at")
    opening = entered.withColumn("before", F.lag("v").over(w)).where(~F.col("v").eqNullSafe(F.col("before")))
    return opening.select(
        "code_name", "op_type", F.col("start_d").alias("start_date"), "incident_name", "equipment_name",
        F.col("equipment_nr").cast("smallint").alias("equipment_nr"), "agent_code",
        F.col("agent_nr").cast("tinyint").alias("agent_nr"),
        F.row_number().over(w).alias("version_nr"),
        *[F.col(f"v.{c}").alias(c) for c in VERSION_VALUES],
        F.col("entered_at").alias("valid_from"),
        F.lead("entered_at").over(w).alias("valid_to"),
    )


def repaired_names(accepted: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Incident names of ``tables`` that miss an accepted one only by case or trailing spaces.

    One row per table and name with the ``accepted_name`` it stands for and its number of
    rows.  Names that match no accepted name, or several, are left out.
    """
    names = None
    for table, rows in tables.items():
        one = rows.where(F.col("incident_name").isNotNull()).groupBy("incident_name").agg(F.count(F.lit(1)).alias("n_rows"))
        one = one.select(F.lit(table).alias("table_name"), "incident_name", "n_rows")
        names = one if names is None else names.unionByName(one)
    folded = accepted.groupBy(fold_case_rtrim("name").alias("folded")).agg(
        F.min("name").alias("accepted_name"), F.count(F.lit(1)).alias("n")
    )
    unknown = names.join(accepted.select(F.col("name").alias("incident_name")), "incident_name", "left_anti")
    found = unknown.withColumn("folded", fold_case_rtrim("incident_name")).join(folded.where("n = 1"), "folded")
    return found.select("table_name", "incident_name", "accepted_name", "n_rows")
