"""Physical plans read only the columns a query needs and push filters to the scan."""

from caseledger import session
from caseledger.operators import intake as guarded
from caseledger.operators.clustering import slice_of
from caseledger.operators.near_names import names_within
from caseledger.plans import activity, forecast, quality, stats, views
from caseledger.plans.intake import operation_batch, repaired_operations
from caseledger.plans.jobs import current_operations
from caseledger.plans.registry import Registry, version_history
from caseledger.sources.storage import TableStore
from caseledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_success_rate_reads_four_columns(spark, sf001):
    plan = _plan(stats.agent_success_rate(spark, sf001))
    assert "ReadSchema: struct<code_name:string,success:int,agent_code:string,agent_nr:int>" in plan


def test_operation_identity_filters_reach_the_scan(spark, sf001):
    plan = _plan(stats.agent_operation_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(code_name), IsNotNull(op_type), IsNotNull(incident_name)]" in plan


def test_role_view_prunes_hidden_columns(spark, sf001):
    plan = _plan(views.leader_stats_view(spark, sf001))
    assert "salary" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_timeline_window_is_bounded_by_days(spark, sf001):
    # The overlap count runs its window over one row per agent and day, not per operation.
    plan = _plan(activity.agent_double_booking(spark, sf001))
    assert "Window" in plan


def test_index_of_near_names_is_never_broadcast(spark):
    # The planner sees two small tables, but each name has hundreds of index entries.
    names = spark.createDataFrame([("Norrhedkrisen A7F",), ("Norrhedkrisen A7",)], "name string")
    plan = _plan(names_within(names, names))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_versions_of_operations_are_shuffled_once(spark, sf0001):
    raw = Tables(spark, sf0001).operation_finished
    plan = _plan(version_history(repaired_operations(raw)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_merged_rows_are_grouped_where_their_table_lays_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "part string, x int")
    distinct = store.by_part(rows, "part").distinct()
    assert _plan(distinct).count("Exchange ") == 1
    store.write_parts(distinct, "merged", "part")
    assert sorted(map(tuple, store.read_parts("merged", rows.schema).collect())) == [("a", 1), ("b", 2)]


def test_slices_are_found_by_halving(spark):
    rows = spark.range(1000).selectExpr("concat('k', id % 100) AS code", "CAST(id AS int) AS nr")
    sliced = rows.withColumn("slice", slice_of(rows, ["code", "nr"]))
    assert "lambda" not in _plan(sliced)
    found = [r.slice for r in sliced.orderBy("code", "nr").collect()]
    assert found == [i * 64 // 1000 for i in range(1000)]


def test_current_operations_need_no_accepted_table(spark, sf0001, tmp_path):
    spark.conf.set("caseledger.store.dir", str(tmp_path))
    try:
        assert current_operations(spark, sf0001).count() > 0
        assert not Registry(spark, sf0001).store.exists("operation_finished")
    finally:
        spark.conf.unset("caseledger.store.dir")


def test_many_rows_are_ranked_in_small_tasks(spark, sf0001, monkeypatch):
    raw, reg = Tables(spark, sf0001).operation_finished, Registry(spark, sf0001)
    parents = {p: reg.table(p) for p in ("incident", "leader", "field_agent", "equipment")}
    usual = operation_batch(raw, parents)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(guarded, "MANY_PARENTS", 10)
    plans, materialize = [], guarded.materialize
    monkeypatch.setattr(guarded, "materialize", lambda df, label: plans.append((label, _plan(df))) or materialize(df, label))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    try:
        many = operation_batch(raw, parents)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "REPARTITION_BY_NUM" in dict(plans)["checked"]
    for part in ("accepted", "rejected", "warnings"):
        assert getattr(usual, part).exceptAll(getattr(many, part)).isEmpty()
        assert getattr(many, part).exceptAll(getattr(usual, part)).isEmpty()


def test_copies_meet_before_they_are_counted(spark, sf0001):
    plan = _plan(quality.operation_exact_duplicates(spark, sf0001))
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange ", 1)[1]


def test_success_features_group_the_feed_once(spark, sf0001):
    t = Tables(spark, sf0001)
    finished = t.operation_finished
    plan = _plan(forecast.SuccessFeatures(finished, t.field_agent).features(finished))
    assert "operation_finished.parquet" not in plan


def test_rows_of_an_operation_are_moved_once_for_its_team(spark):
    # Made-up rows: one agent twice, one without a number.
    rows = spark.createDataFrame(
        [("A10", "Spaning", "2020-1-5", "2020-01-15", "Myr 1", s, "L", 1, a, n) for s, a, n in ((1, "A", 1), (0, "A", 1), (None, "B", 2), (1, "C", None))],
        "code_name string, op_type string, start_date string, end_date string, incident_name string, success int, "
        "leader_code string, leader_nr int, agent_code string, agent_nr int",
    )
    ops = forecast.operation_frame(rows)
    assert _plan(ops).count("Exchange ") == 1
    (op,) = ops.collect()
    assert sorted(map(tuple, op.team)) == [("A", 1), ("B", 2)]
    assert (op.label, op.span_days, op.team_size, op.leader_code, op.leader_nr) == (0.0, 10.0, 2, "L", 1)
