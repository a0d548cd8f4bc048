"""Stored tables across jobs, logs that only grow, and operators at awkward shapes."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from caseledger.operators.expand import key_product
from caseledger.operators.graph import connected_components
from caseledger.operators.intervals import overlapping_pairs
from caseledger.operators.ordering import sorted_layout
from caseledger.plans import activity, jobs
from caseledger.plans.registry import Registry
from caseledger.plans.stats import coverage_by_leader


def test_a_long_chain_is_one_component(spark):
    # 1, 2, ..., 299, 0: the smallest node is the last link of the chain.
    order = [*range(1, 300), 0]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src int, dst int")
    got = connected_components(spark.range(301).select(F.col("id").cast("int").alias("node")), edges).collect()
    assert {(r.label, r["size"]) for r in got} == {(0, 300), (300, 1)}


def test_a_hot_incident_is_emitted_by_several_tasks(spark):
    left = spark.createDataFrame([("hot",)] * 4 + [("cold",), (None,)], "name string")
    right = spark.range(300_000).select(F.when(F.col("id") > 0, "hot").otherwise("cold").alias("incident_name"))
    pairs = key_product(left, "name", right, "incident_name")
    sizes = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4 * 299_999 + 1
    assert len(sizes) >= 4 and max(r["count"] for r in sizes) < 900_000


def test_pair_counts_stay_exact_when_large(spark):
    days = spark.createDataFrame([("a", 1, 2, 200_000_003)], "m string, start int, end int, n long")
    many = days.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(3))))
    assert overlapping_pairs(many, ["m"]).first().n_pairs == 3
    n = 200_000_003
    assert spark.sql(f"SELECT {n}L * ({n}L - 1) div 2 AS n").first().n == n * (n - 1) // 2


def test_refreshed_leader_statistics_survive_later_jobs(spark, sf0001, tmp_path):
    spark.conf.set("caseledger.store.dir", str(tmp_path / "store"))
    try:
        refreshed = {tuple(r) for r in jobs.leader_stats_refresh(spark, sf0001).collect()}
        jobs.report_intake(spark, sf0001)
        assert {tuple(r) for r in Registry(spark, sf0001).table("leader").collect()} == refreshed
        assert any(r[6] for r in refreshed)
        jobs.leader_intake(spark, sf0001)
        assert {tuple(r) for r in Registry(spark, sf0001).table("leader").collect()} != refreshed
    finally:
        spark.conf.unset("caseledger.store.dir")


def test_changed_feeds_are_loaded_again_and_the_log_keeps_its_rows(spark, tmp_path):
    # Incidents made up for this test.
    at = datetime.datetime(2020, 1, 1)
    schema = "name string, nr bigint, place string, entered_by string, entered_at timestamp_ntz"
    feeds = tmp_path / "feeds"
    reg = lambda: Registry(spark, str(feeds), root=str(tmp_path / "store"))

    def deliver(*names):
        rows = [(n, i, "x", "me", at) for i, n in enumerate(names)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(feeds / "incident.parquet"))

    deliver("one", "two")
    assert {r.name for r in reg().table("incident").collect()} == {"one", "two"}
    deliver("one", "three")
    assert {r.name for r in reg().table("incident").collect()} == {"one", "three"}
    assert sorted(r.name for r in reg().incident_log().collect()) == ["one", "three", "two"]


def test_every_raise_adds_its_rows_to_the_log(spark, sf0001, tmp_path):
    spark.conf.set("caseledger.store.dir", str(tmp_path / "store"))
    try:
        first = jobs.salary_raise_log(spark, sf0001).collect()
        second = jobs.salary_raise_log(spark, sf0001, 5, 14000).collect()
        agents = {(r.code, r.nr): r.salary for r in Registry(spark, sf0001).table("field_agent").collect()}
        assert {(r.code, r.nr): r.salary_before for r in first} == agents
        assert all(r.salary_after == (r.salary_before * 110 + 50) // 100 and r.pct == 10 and r.raised_by for r in first)
        assert {(r.code, r.nr) for r in second} == {k for k, v in agents.items() if v < 14000}
        assert Registry(spark, sf0001).store.read_loads("salary_raise_log").count() == len(first) + len(second)
    finally:
        spark.conf.unset("caseledger.store.dir")


def test_many_equal_first_values_span_several_files(spark, tmp_path):
    rows = spark.range(4000).select(F.lit(None).cast("date").alias("end_date"), "id")
    sorted_layout(rows, [F.col("end_date").asc_nulls_first(), "id"], str(tmp_path / "sorted"))
    assert len(list((tmp_path / "sorted").glob("part-*.parquet"))) > 1


def test_report_coverage_by_hand(spark):
    leader = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "code string, nr int")
    op = lambda name, end: ("K12", "watch", "2020-1-1", name, end, 1, "A", 1)
    cols = "code_name string, op_type string, start_date string, incident_name string, end_date string, success int, leader_code string, leader_nr int"
    finished = spark.createDataFrame(
        [op("fire", "2020-01-05"), op("fire", "2020-1-9"), op("flood", "2020-02-01"), op("theft", None), op("fog", "2020-01-02")], cols
    )
    report = spark.createDataFrame(
        [("fire", "2020-01-08"), ("fire", "2020-01-12"), ("flood", "2020-2-11"), ("flood", "2020-2-11"), ("theft", "unknown")],
        "incident_name string, report_date string",
    )
    got = {tuple(r) for r in coverage_by_leader(leader, finished, report).collect()}
    assert got == {("A", 1, 4, 3, 0.75, 6.5), ("B", 2, 0, 0, None, None)}


def test_distinct_agents_stay_within_their_bound_at_the_largest_scale(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = activity.approx_distinct_agents_per_incident(spark, folder)
    rows = spark.read.parquet(f"{folder}/operation_finished.parquet").where("incident_name is not null")
    exact = rows.groupBy("incident_name").agg(F.count_distinct("agent_code", "agent_nr").alias("n"))
    assert exact.join(got, "incident_name").where("abs(n_agents - n) > 0.15 * n").count() == 0
    assert got.count() == exact.count()


@pytest.mark.parametrize("name", ["sf0.001"])
def test_forecasts_follow_their_feeds(spark, name, tmp_path):
    from caseledger.plans import forecast

    source, feeds = os.path.join(os.environ["TEST_DATA_DIR"], name), tmp_path / "feeds"
    spark.conf.set("caseledger.store.dir", str(tmp_path / "store"))
    try:
        for table in ("field_agent", "operation_ongoing", "operation_finished"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(feeds / f"{table}.parquet"))
        before = {tuple(r) for r in forecast.ongoing_success_forecast(spark, str(feeds)).collect()}
        again = {tuple(r) for r in forecast.ongoing_success_forecast(spark, str(feeds)).collect()}
        assert {r[:-1] for r in before} == {r[:-1] for r in again}
        # Made-up history: every operation before the cut-off turns out the other way.
        turned = spark.read.parquet(f"{source}/operation_finished.parquet").withColumn("success", 1 - F.col("success"))
        turned.write.mode("overwrite").parquet(str(feeds / "operation_finished.parquet"))
        after = {tuple(r) for r in forecast.ongoing_success_forecast(spark, str(feeds)).collect()}
        assert after != before
    finally:
        spark.conf.unset("caseledger.store.dir")
