"""Streaming intake of incidents and finished operations, and arrivals per day.

Every table a micro-batch writes is a version keyed by its batch id, so a replay of a
batch (after a failure between its writes and the checkpoint commit) overwrites its own
versions and nothing is written twice; a restart resumes from the checkpoint.

Key competitions run in Spark's state store as a running minimum over the intake's
order: the result does not depend on batch boundaries, a row stamped earlier that
arrives later still wins, and nothing is dropped for arriving late because no
watermark expires the keys.  Each batch writes only the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.intake import first_wins, split_valid
from caseledger.plans import intake as rules
from caseledger.plans.registry import Registry
from caseledger.sources.storage import TableStore
from caseledger.sources.tables import RAW_SCHEMAS


def feed_path(source_dir: str, name: str) -> str:
    """A stream source path matching the one Parquet file of a feed (a folder also works)."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


# --------------------------------------------------------------------------- keyed winners

def _nulls_last(c: str) -> list[F.Column]:
    return [F.col(c).isNull(), F.col(c)]


def _order_struct(df: DataFrame, first: list[str]) -> F.Column:
    """An intake's winning order as one struct, so that ``min`` picks the winner.

    ``first`` columns come first, then every other column; each ascends with NULL
    last, which the ``(c IS NULL, c)`` pairs give.
    """
    parts: list[F.Column] = []
    for c in first:
        parts += _nulls_last(c)
    for c in df.columns:
        if c not in first:
            parts += _nulls_last(c)
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


class KeyedWinners:
    """The winning row per key of a stream, kept in Spark's state store.

    A streaming ``min`` over the intake's order (update mode) holds one row per key;
    each batch writes only the keys it changed, under its batch id, to a changelog, and
    readers take the newest change per key.  The minimum does not depend on batch
    boundaries, a replayed batch rewrites its own changelog version, and no watermark
    expires keys, so late rows still compete.
    """

    def __init__(self, store: TableStore, changes: str, key: list[str], first: list[str]):
        self.store, self.changes, self.key, self.first = store, changes, key, first

    def best_of(self, valid: DataFrame) -> DataFrame:
        row = F.struct(*[F.col(c) for c in valid.columns])
        best = F.min(F.struct(_order_struct(valid, self.first).alias("o"), row.alias("r")))
        return valid.groupBy(*self.key).agg(best.alias("w"))

    def record(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("w.r.*").withColumn("batch_id", F.lit(batch_id))
        self.store.write_version(rows, self.changes, batch_id + 1)

    def current(self) -> DataFrame | None:
        if not self.store.committed_versions(self.changes):
            return None
        changes = self.store.read_all_versions(self.changes)
        cols = [c for c in changes.columns if c != "batch_id"]
        latest = changes.groupBy(*self.key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("w"))
        return latest.select("w.*")


# State on the workers' disks, with bounded memory: a key is kept for good, so keys outgrow any heap.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _run(stream, handler, checkpoint: str, mode: str = "append") -> None:
    """Process what has arrived since the checkpoint, then stop."""
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        conf.set(name, value)
    try:
        started = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        started.awaitTermination()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def _land_and_compete(spark, source: DataFrame, job, winners: KeyedWinners, valid_schema, checkpoint: str, files_per_batch) -> None:
    """Check each arriving row once and land it; then let the landed valid rows compete.

    Checks run on plain batches, where adaptive execution splits the rows of an incident that
    most rows refer to.  A batch landed again is read again, which changes no minimum.
    """
    _run(source, job.land, f"{checkpoint}/rows")
    if job.store.committed_versions(job.LANDED):
        landed = _reader(spark, f"{job.store.path(job.LANDED)}/v*", valid_schema, files_per_batch)
        _run(winners.best_of(landed), winners.record, f"{checkpoint}/landed", "update")


def _reader(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# --------------------------------------------------------------------------- incidents

class IncidentStream:
    """Incident intake over a stream: accepted incidents, quarantine and audit log.

    Names compete in the state store (``KeyedWinners``).  Numbers then compete among
    the current name winners when the accepted table is read: a number's winner can
    change when another name's winner moves away from it, so that stage is not a
    running minimum and is derived from the name winners instead of being stored.
    """

    REJECTS, LANDED, CHANGES = "stream_incident_rejects", "stream_incident_landed", "stream_incident_changes"
    LOG, QUARANTINE = "stream_incident_log", "stream_incident_quarantine"

    def __init__(self, store: TableStore):
        self.store = store
        self.names = KeyedWinners(store, self.CHANGES, ["name"], ["entered_at", "nr", "place"])

    def land(self, batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch, rules.incident_rules())
        self.store.write_version(bad, self.REJECTS, batch_id + 1)
        self.store.write_version(valid, self.LANDED, batch_id + 1)

    def _name_winners(self) -> DataFrame:
        current = self.names.current()
        if current is None:
            return self.store.spark.createDataFrame([], RAW_SCHEMAS["incident"])
        return current

    def accepted_rows(self) -> DataFrame:
        winners = self._name_winners()
        accepted, _ = first_wins(winners, ["nr"], rules.incident_order(winners), "repeated_nr")
        return accepted

    def accepted(self) -> DataFrame:
        return self.accepted_rows().select("name", "nr", "place")

    def audit_log(self) -> DataFrame:
        return rules.incident_log_of(self.accepted_rows())

    def quarantine(self) -> DataFrame:
        """Rows rejected by rule, rows that lost their name, and name winners that lost their number."""
        rejects = self.store.read_all_versions(self.REJECTS)
        if not self.store.committed_versions(self.LANDED):
            return rejects
        landed = self.store.read_all_versions(self.LANDED)
        _, lost_name = first_wins(landed, ["name"], rules.incident_order(landed), "repeated_name")
        winners = self._name_winners()
        _, lost_nr = first_wins(winners, ["nr"], rules.incident_order(winners), "repeated_nr")
        return rejects.unionByName(lost_name).unionByName(lost_nr)

    def publish(self) -> None:
        """Store the log and the quarantine as they stand after the batches of this run.

        A later batch may take an accepted incident's place, so both are written whole, as
        new versions: one log row per accepted incident, however often batches are replayed.
        """
        self.store.write(self.audit_log(), self.LOG)
        self.store.write(self.quarantine(), self.QUARANTINE)


def ingest_incidents(
    spark: SparkSession, stream_path: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> IncidentStream:
    job = IncidentStream(store)
    source = _reader(spark, stream_path, RAW_SCHEMAS["incident"], files_per_batch)
    _land_and_compete(spark, source, job, job.names, RAW_SCHEMAS["incident"], checkpoint, files_per_batch)
    job.publish()
    return job


def incident_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the incident feed through the intake rules; the final accepted incidents."""
    reg = Registry(spark, source_dir)
    store = reg.store
    job = ingest_incidents(spark, feed_path(source_dir, "incident"), store, f"{store.root}/streams/incident/checkpoint")
    return job.accepted()


# --------------------------------------------------------------------------- operations

class OperationStream:
    """Finished-operation intake over a stream, against parents read in full.

    One streaming query lands each batch's rejected and valid rows under its batch id;
    a second reads the valid ones and keeps the winning row per eight-column key in the
    state store (``KeyedWinners``).  The stored table is the newest change per key, so nothing is
    rewritten per batch.
    """

    REJECTS, LANDED, CHANGES = "stream_operation_rejects", "stream_operation_landed", "stream_operation_changes"
    QUARANTINE = "stream_operation_quarantine"

    def __init__(self, store: TableStore, parents: dict[str, DataFrame]):
        self.store = store
        self.parents = parents
        self.keys = KeyedWinners(store, self.CHANGES, list(rules.OPERATION_KEY_TYPED), ["entered_at", "success"])

    def land(self, batch: DataFrame, batch_id: int) -> None:
        valid, bad = rules.operation_checks(batch, self.parents, has_success=True, stage=True)
        self.store.write_version(bad, self.REJECTS, batch_id + 1)
        self.store.write_version(valid, self.LANDED, batch_id + 1)

    def stored_rows(self) -> DataFrame:
        current = self.keys.current()
        if current is None:
            empty = self.store.spark.createDataFrame([], RAW_SCHEMAS["operation_finished"])
            return rules.typed_operations(rules.repaired_operations(empty), True)
        return rules.typed_operations(current, True)

    def quarantine(self) -> DataFrame:
        """Rejected rows with reasons: rule breakers, and valid rows that lost their key."""
        rejects = self.store.read_all_versions(self.REJECTS)
        if not self.store.committed_versions(self.LANDED):
            return rejects
        landed = self.store.read_all_versions(self.LANDED)
        order = rules.operation_order(landed, finished=True)
        _, losers = first_wins(landed, list(rules.OPERATION_KEY_TYPED), order, "repeated_key")
        return rejects.unionByName(losers.drop("start_d", "end_given", "end_d"))

    def publish(self) -> None:
        """Store the quarantine, repeated keys included, as it stands after this run's batches."""
        self.store.write(self.quarantine(), self.QUARANTINE)


def ingest_operations(
    spark: SparkSession,
    stream_path: str,
    store: TableStore,
    parents: dict[str, DataFrame],
    checkpoint: str,
    files_per_batch: int | None = None,
) -> OperationStream:
    job = OperationStream(store, parents)
    source = _reader(spark, stream_path, RAW_SCHEMAS["operation_finished"], files_per_batch)
    nothing = spark.createDataFrame([], RAW_SCHEMAS["operation_finished"])
    valid_schema = rules.operation_checks(nothing, parents, has_success=True)[0].schema
    _land_and_compete(spark, source, job, job.keys, valid_schema, checkpoint, files_per_batch)
    job.publish()
    return job


def operation_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream finished operation rows through repair and validation; the stored rows."""
    reg = Registry(spark, source_dir)
    parents = {p: reg.table(p) for p in ("incident", "leader", "field_agent", "equipment")}
    store = reg.store
    job = ingest_operations(
        spark, feed_path(source_dir, "operation_finished"), store, parents,
        f"{store.root}/streams/operation_finished/checkpoint",
    )
    return job.stored_rows()


# --------------------------------------------------------------------------- arrivals per day

ARRIVALS = "stream_arrivals_updates"


def arrivals_per_day_of(stream: DataFrame, lag_days: int = 30) -> DataFrame:
    """Running per-day counts of arriving rows and of those that arrived late."""
    from caseledger.functions.dates import lenient_date

    end = lenient_date("end_date")
    late = end.isNotNull() & (F.datediff(F.to_date("entered_at"), end) > lag_days)
    return stream.select(F.to_date("entered_at").alias("entry_day"), late.alias("late")).groupBy("entry_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    )


def ingest_arrivals(
    spark: SparkSession, stream_path: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Keep per-day arrival counts up to date; each batch stores the days it changed."""
    reader = spark.readStream.schema(RAW_SCHEMAS["operation_finished"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = arrivals_per_day_of(reader.parquet(stream_path))

    def handler(updated: DataFrame, batch_id: int) -> None:
        store.write_version(updated.withColumn("batch_id", F.lit(batch_id)), ARRIVALS, batch_id + 1)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def arrivals_table(store: TableStore) -> DataFrame:
    """The current per-day counts: for each day, the values of the latest batch that changed it."""
    schema = "entry_day date, n_rows bigint, n_late bigint, batch_id bigint"
    updates = store.read_all_versions(ARRIVALS, schema)
    latest = updates.groupBy("entry_day").agg(
        F.max_by(F.struct("n_rows", "n_late"), F.col("batch_id")).alias("c")
    )
    return latest.select("entry_day", F.col("c.n_rows").alias("n_rows"), F.col("c.n_late").alias("n_late"))


def arrivals_per_day_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    store = Registry(spark, source_dir).store
    ingest_arrivals(
        spark, feed_path(source_dir, "operation_finished"), store, f"{store.root}/streams/arrivals/checkpoint"
    )
    return arrivals_table(store)
