"""Loads of newly entered rows against full intakes of the same feeds."""

import datetime

from pyspark.sql import functions as F

from caseledger.plans import jobs
from caseledger.plans.loads import LOADED, Loads
from caseledger.plans.registry import Registry
from caseledger.sources.tables import RAW_SCHEMAS, table_path


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_loads_equal_a_full_intake(spark, sf0001, tmp_path):
    reg = Registry(spark, sf0001, root=str(tmp_path / "store"))
    loads = Loads(reg, "test")
    entered = F.col("entered_at")
    steps = [entered < "2012-06-01", (entered >= "2012-06-01") & (entered < "2019-03-05"), entered >= "2019-03-05"]
    # The last load is repeated, which changes nothing.
    for number, part in [*enumerate(steps, 1), (len(steps), steps[-1])]:
        loads.load(number, {name: reg.feeds.get(name).where(part) for name in LOADED})
    for name in LOADED:
        assert same(reg.build(name), loads.table(name)), name
        assert same(reg.quarantine(name), loads.quarantine(name)), name
    assert reg.incident_log().count() == loads.table("incident").count()


def test_counts_of_both_loads(spark, sf0001, tmp_path):
    spark.conf.set("caseledger.store.dir", str(tmp_path / "store"))
    try:
        got = {r.table_name: r for r in jobs.incremental_load(spark, sf0001).collect()}
        stored = {r.table_name: r.accepted_rows for r in jobs.full_rebuild(spark, sf0001).collect()}
    finally:
        spark.conf.unset("caseledger.store.dir")
    assert {n: r.stored_rows for n, r in got.items()} == {n: stored[n] for n in LOADED}
    assert all(r.new_rows > 0 and r.stored_rows <= r.first_rows + r.new_rows + r.readmitted_rows for r in got.values())
    assert got["incident"].readmitted_rows == 0 and got["operation_finished"].readmitted_rows > 0


def test_a_load_moves_rows_once(spark, tmp_path, monkeypatch):
    # All rows are made up for this test.
    at = [datetime.datetime(2020, 2, day) for day in (1, 2, 3)]
    feeds = {name: [] for name in LOADED} | {
        "equipment_type": [(1, 1, "optik")],
        "equipment": [("Kikare", 1, "liten", 1, 1)],
        "leader": [("A", 1, 20000, "Ann", "Ek", None, None, None)],
        "field_agent": [("B", 2, 15000, "Bo", "Alm", "high", "spaning")],
    }
    feeds["incident"] = [("Krisen 1", 1, "Lund", "gl_A1", at[0])]
    operation = ("A01", "Spaning", "2020-01-05", "2020-01-09", "Krisen 1")
    members = ("A", 1, "Kikare", 1, "B", 2)
    feeds["operation_finished"] = [(*operation, success, *members, when) for success, when in ((1, at[2]), (0, at[1]))]
    for name, rows in feeds.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))

    reg = Registry(spark, str(tmp_path), root=str(tmp_path / "store"))
    loads, plans, write_parts = Loads(reg, "test"), {}, reg.store.write_parts

    def noted(df, name, *args, **kwargs):
        plans[name.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return write_parts(df, name, *args, **kwargs)

    monkeypatch.setattr(reg.store, "write_parts", noted)
    loads.load(1, {name: reg.feeds.get(name) for name in LOADED})
    # Rows are ranked where the move that lays them out by month has put them.
    plan = plans["operation_finished"]
    assert plan.count("Exchange ") == 1 and "Window" in plan
    assert [r.success for r in loads.table("operation_finished").collect()] == [0]
    assert [(r.success, r.reasons) for r in loads.quarantine("operation_finished").collect()] == [(1, ["repeated_key"])]
