"""Registry jobs: stored results match their DuckDB statements, reruns change nothing,
and layouts keep their order across and within files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseledger.plans import intake, jobs
from caseledger.plans.registry import Registry
from caseledger.sources.storage import TableStore
from caseledger.streaming import ingest
from oracle import assert_same, duck_rows, normalized

JOBS = [
    "equipment_type_intake",
    "equipment_intake",
    "leader_intake",
    "field_agent_intake",
    "agent_equipment_intake",
    "incident_intake",
    "incident_audit_log",
    "operation_finished_intake",
    "operation_ongoing_intake",
    "report_intake",
    "full_rebuild",
    "salary_raise",
    "leader_stats_refresh",
    "operation_state_merge",
    "operation_correction_upsert",
    "operation_version_history",
    "incident_reference_repair",
    "operations_by_end_layout",
    "incident_by_nr_layout",
    "agent_info_layout",
    "role_extract_leader",
    "role_extract_agent",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(jobs, name)(spark, source)
    assert_same(df, getattr(intake, name.upper() + "_SQL"), source)


def _stored(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.mark.parametrize(
    "name", ["incident_intake", "full_rebuild", "operation_state_merge", "leader_stats_refresh",
             "operation_correction_upsert", "incident_audit_log"]
)
def test_rerun_leaves_same_contents(spark, odd_dir, name):
    first = _stored(getattr(jobs, name)(spark, odd_dir))
    second = _stored(getattr(jobs, name)(spark, odd_dir))
    assert first == second


def test_every_row_is_accepted_rejected_or_a_removed_copy(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    for table in ("leader", "field_agent", "equipment_type", "equipment", "incident", "report",
                  "operation_finished", "operation_ongoing", "agent_equipment"):
        accepted = reg.build(table).count()
        rejected = reg.quarantine(table).count()
        raw = reg.feeds.get(table)
        if table in ("incident", "report", "operation_finished", "operation_ongoing"):
            assert accepted + rejected == raw.count(), table
        else:
            assert accepted + rejected <= raw.count(), table
        reasons = reg.quarantine(table).where(F.size("reasons") == 0).count()
        assert reasons == 0, table


def test_operations_list_their_agents_and_equipment(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    numbers = {r.name: r.nr for r in reg.table("incident").collect()}
    expected = {}
    for r in reg.table("operation_finished").collect():
        agents, equipment = expected.setdefault((r.code_name, r.op_type, r.start_date, r.incident_name), (set(), set()))
        agents.add((r.agent_code, r.agent_nr))
        equipment.add((r.equipment_name, r.equipment_nr))
    rows = jobs.operation_teams_and_equipment(spark, odd_dir).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        agents, equipment = expected[r.code_name, r.op_type, r.start_date, r.incident_name]
        assert r.incident_nr == numbers[r.incident_name]
        assert [tuple(x) for x in r.agents] == sorted(agents)
        assert [tuple(x) for x in r.equipment] == sorted(equipment, key=lambda e: (e[0].encode(), e[1]))
    assert reg.store.read("agents_in_operations").count() == sum(len(a) for a, _ in expected.values())


def test_repaired_feeds_keep_their_rows_and_need_no_second_repair(spark, odd_dir):
    from caseledger.plans.registry import repaired_names

    jobs.incident_reference_repair(spark, odd_dir)
    reg = Registry(spark, odd_dir)
    for name in ("operation_finished", "operation_ongoing", "report", "observation"):
        raw, whole = reg.feeds.get(name), reg.store.read(f"repaired/{name}")
        others = [c for c in raw.columns if c != "incident_name"]
        assert whole.columns == raw.columns
        assert _stored(whole.select(*others)) == _stored(raw.select(*others))
        assert repaired_names(reg.table("incident"), {name: whole}).isEmpty()


def _file_order(path, col):
    files = sorted(p for p in __import__("glob").glob(f"{path}/*.parquet"))
    values = []
    for f in files:
        values.append(pq.read_table(f, columns=[col]).column(col).to_pylist())
    return values


def _nulls_first_key(v):
    return (v is not None, v)


@pytest.mark.parametrize(
    "job,table,col",
    [
        ("operations_by_end_layout", "layouts/operation_finished_by_end", "end_date"),
        ("incident_by_nr_layout", "layouts/incident_by_nr", "nr"),
    ],
)
def test_layout_is_ordered_across_and_within_files(spark, sf001, job, table, col):
    getattr(jobs, job)(spark, sf001)
    reg = Registry(spark, sf001)
    path = reg.store.current_path(table).removeprefix("file:")
    per_file = _file_order(path, col)
    flat = [v for vals in per_file for v in vals]
    assert flat == sorted(flat, key=_nulls_first_key)
    if col == "nr":
        assert len(set(flat)) == len(flat)
    nonempty = [vals for vals in per_file if vals]
    for a, b in zip(nonempty, nonempty[1:]):
        assert _nulls_first_key(a[-1]) <= _nulls_first_key(b[0])


def test_role_extract_publishes_only_granted_objects(spark, odd_dir):
    out = jobs.role_extract_agent(spark, odd_dir)
    names = {r.object_name for r in out.collect()}
    assert names == {"leader_names_view", "operation_history_view", "incident_history_join", "report"}
    reg = Registry(spark, odd_dir)
    for obj in names:
        published = reg.store.read(f"roles/agent/{obj}")
        assert "salary" not in published.columns
        assert "first_name" not in published.columns


def test_salary_raise_compounds_and_keeps_limit(spark):
    from caseledger.plans.registry import percent_raise

    df = spark.createDataFrame([(12005,), (60000,), (None,), (59999,)], "salary int")
    once = percent_raise(df, "salary", 10, 60000)
    assert [r.salary for r in once.collect()] == [13206, 60000, None, 65999]
    twice = percent_raise(once, "salary", 10, 60000)
    assert [r.salary for r in twice.collect()] == [14527, 60000, None, 65999]


def _refused(rows):
    """Refused rows with their reasons as text."""
    return _stored(rows.select(*sorted(set(rows.columns) - {"reasons"}), F.array_join("reasons", ",").alias("why")))


def test_incident_stream_equals_batch_across_batches_and_restarts(spark, odd_dir, tmp_path):
    # The feed is split into several files so that the stream sees several batches,
    # then the stream is stopped after part of them and resumed from its checkpoint.
    feed = spark.read.parquet(f"{odd_dir}/incident.parquet")
    parts = feed.randomSplit([1.0] * 5, seed=3)
    folder = str(tmp_path / "incident_feed")
    store = Registry(spark, odd_dir, root=str(tmp_path / "store")).store
    checkpoint = str(tmp_path / "checkpoint")
    for i, part in enumerate(parts[:3]):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    ingest.ingest_incidents(spark, f"{folder}/*", store, checkpoint, files_per_batch=1)
    for i, part in enumerate(parts[3:], start=3):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    job = ingest.ingest_incidents(spark, f"{folder}/*", store, checkpoint, files_per_batch=1)
    assert len(store.committed_versions(job.CHANGES)) >= 2
    assert_same(job.accepted(), intake.INCIDENT_INTAKE_SQL, odd_dir)
    assert_same(store.read(job.LOG), intake.INCIDENT_AUDIT_LOG_SQL, odd_dir)
    assert _refused(store.read(job.QUARANTINE)) == _refused(intake.incident_batch(feed)[0].rejected)
    ingest.ingest_incidents(spark, f"{folder}/*", store, checkpoint)
    assert_same(store.read(job.LOG), intake.INCIDENT_AUDIT_LOG_SQL, odd_dir)


def test_incident_stream_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    store = Registry(spark, sf001, root=str(tmp_path / "store")).store
    job = ingest.IncidentStream(store)
    feed = spark.read.parquet(f"{sf001}/incident.parquet")
    a, b = feed.randomSplit([1.0, 1.0], seed=5)
    job.land(a, 0)
    job.land(b, 1)
    before = _stored(job.quarantine())
    job.land(b, 1)
    assert _stored(job.quarantine()) == before
    assert len(store.committed_versions(job.LANDED)) == 2


def test_operation_stream_equals_batch_with_late_rows_and_restarts(spark, sf001, tmp_path):
    reg = Registry(spark, sf001, root=str(tmp_path / "store"))
    parents = {p: reg.build(p) for p in ("incident", "leader", "field_agent", "equipment")}
    feed = spark.read.parquet(f"{sf001}/operation_finished.parquet")
    folder = str(tmp_path / "ops_feed")
    checkpoint = str(tmp_path / "checkpoint")
    # Batches out of entered_at order: the latest entries arrive first.
    late_first = feed.where(F.year("entered_at") >= 2020)
    early = feed.where(F.year("entered_at") < 2020)
    late_first.coalesce(1).write.parquet(f"{folder}/part0")
    ingest.ingest_operations(spark, f"{folder}/*", reg.store, parents, checkpoint, files_per_batch=1)
    for i, part in enumerate(early.randomSplit([1.0, 1.0], seed=2), start=1):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    job = ingest.ingest_operations(spark, f"{folder}/*", reg.store, parents, checkpoint, files_per_batch=1)
    assert len(reg.store.committed_versions(job.CHANGES)) >= 2
    assert_same(job.stored_rows(), intake.OPERATION_FINISHED_INTAKE_SQL, sf001)
    assert _refused(reg.store.read(job.QUARANTINE)) == _refused(intake.operation_batch(feed, parents).rejected)
    # A restart with nothing new changes nothing.
    again = ingest.ingest_operations(spark, f"{folder}/*", reg.store, parents, checkpoint, files_per_batch=1)
    assert _stored(again.stored_rows()) == _stored(job.stored_rows())


def test_operation_stream_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    reg = Registry(spark, sf001, root=str(tmp_path / "store"))
    parents = {p: reg.build(p) for p in ("incident", "leader", "field_agent", "equipment")}
    feed = spark.read.parquet(f"{sf001}/operation_finished.parquet")
    job = ingest.OperationStream(reg.store, parents)
    job.land(feed, 0)
    job.land(feed, 0)
    assert job.quarantine().count() + reg.store.read_version(job.LANDED, 1).count() - \
        job.quarantine().where("reasons[0] = 'repeated_key'").count() == feed.count()


def test_arrivals_stream_counts_every_row(spark, sf001, tmp_path):
    store = Registry(spark, sf001, root=str(tmp_path / "store")).store
    feed = spark.read.parquet(f"{sf001}/operation_finished.parquet")
    folder = str(tmp_path / "ops_feed")
    for i, part in enumerate(feed.randomSplit([1.0] * 3, seed=11)):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    ingest.ingest_arrivals(spark, f"{folder}/*", store, str(tmp_path / "ck"), files_per_batch=1)
    got = {r.entry_day: (r.n_rows, r.n_late) for r in ingest.arrivals_table(store).collect()}
    _, want_rows = duck_rows(
        """
        SELECT entered_at::DATE, count(*),
               count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(end_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                  THEN try_strptime(trim(end_date, ' '), '%Y-%m-%d')::DATE END
                                 < entered_at::DATE - 30)
        FROM operation_finished GROUP BY 1
        """,
        sf001,
    )
    want = {d: (n, late) for d, n, late in want_rows}
    assert got == want


def test_quarantine_summary_covers_every_rejected_row(spark, odd_dir):
    rebuilt = {r.table_name: r.rejected_rows for r in jobs.full_rebuild(spark, odd_dir).collect()}
    summary = jobs.quarantine_summary(spark, odd_dir).collect()
    per_table = {}
    for r in summary:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.n_rows
    for table, rejected in rebuilt.items():
        assert per_table.get(table, 0) >= rejected, table
    repeated = {r.table_name: r.n_rows for r in summary if r.reason.startswith("repeated")}
    assert repeated.get("incident", 0) > 0


def test_warnings_summary_counts_accepted_rows_only(spark, odd_dir):
    accepted = {r.table_name: r.accepted_rows for r in jobs.full_rebuild(spark, odd_dir).collect()}
    for r in jobs.intake_warnings_summary(spark, odd_dir).collect():
        assert 0 < r.n_rows <= accepted[r.table_name], (r.table_name, r.rule)


def test_corrections_merge_in_any_batch_order(spark, sf001, tmp_path):
    from caseledger.plans.jobs import CURRENT, upsert_corrections

    feed = spark.read.parquet(f"{sf001}/operation_finished.parquet")
    first, second = feed.randomSplit([1.0, 1.0], seed=9)
    results = []
    for name, batches in (("ab", [first, second]), ("ba", [second, first, second])):
        reg = Registry(spark, sf001, root=str(tmp_path / name))
        parents = {p: reg.build(p) for p in ("incident", "leader", "field_agent", "equipment")}
        for b in batches:
            upsert_corrections(reg, b, parents)
        paths = reg.store.part_paths(CURRENT)
        results.append(_stored(spark.read.parquet(*paths)))
    assert results[0] == results[1]


def test_stream_state_is_kept_on_disk_and_the_session_left_as_it_was(spark, sf0001, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    ingest.ingest_incidents(spark, ingest.feed_path(sf0001, "incident"), TableStore(spark, str(tmp_path / "store")), str(tmp_path / "at"))
    assert "RocksDB" in (tmp_path / "at" / "landed" / "offsets" / "0").read_text()
    assert spark.conf.get(name) == before
