"""Queries without one exact answer, checked by their stated laws."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from caseledger.plans import activity, forecast, teams
from caseledger.sources.tables import Tables
from oracle import duck_rows
from caseledger.plans.views import duck_date


def test_distinct_agents_within_fifteen_percent(spark, sf001):
    got = {r.incident_name: r.n_agents for r in activity.approx_distinct_agents_per_incident(spark, sf001).collect()}
    _, exact = duck_rows(activity.EXACT_AGENTS_PER_INCIDENT_SQL, sf001)
    want = dict(exact)
    assert set(got) == set(want)
    for name, n in want.items():
        assert abs(got[name] - n) <= 0.15 * n, (name, got[name], n)


def test_duration_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.op_type: r for r in activity.approx_duration_quantiles(spark, sf001).collect()}
    durations = {}
    for op_type, days in [
        (r.op_type, r.days) for r in activity.operation_durations(Tables(spark, sf001).operation_finished).collect()
    ]:
        durations.setdefault(op_type, []).append(days)
    assert set(got) == set(durations)
    for op_type, values in durations.items():
        values.sort()
        n = len(values)
        row = got[op_type]
        assert row.n_operations == n
        for q, reported in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            allowed = set(values[lo - 1:hi])
            assert reported in allowed, (op_type, q, reported)


def test_teams_match_union_find(spark, odd_dir):
    got = {(r.agent_code, r.agent_nr): (r.component_code, r.component_nr, r.component_size)
           for r in teams.agent_collaboration_components(spark, odd_dir).collect()}
    _, rows = duck_rows(
        f"SELECT code_name, op_type, {duck_date('start_date')}, incident_name, agent_code, agent_nr "
        "FROM operation_finished WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL",
        odd_dir,
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for code_name, op_type, start, incident, code, nr in rows:
        parent.setdefault((code, nr), (code, nr))
        if None not in (code_name, op_type, start, incident):
            groups.setdefault((code_name, op_type, start, incident), []).append((code, nr))
    for members in groups.values():
        root = find(members[0])
        for m in members[1:]:
            other = find(m)
            if other != root:
                parent[other] = root
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda n: (n[0].encode("utf-8"), n[1]))
        for node in members:
            want[node] = (smallest[0], smallest[1], len(members))
    assert got == want


def test_success_model_auc_on_held_out_operations(spark, sf001):
    t = Tables(spark, sf001)
    _, _, scored = forecast.train_and_score(t.operation_finished, t.field_agent)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.62
    scores = forecast.operation_success_model(spark, sf001)
    assert scores.where("p_success < 0 OR p_success > 1 OR p_success IS NULL").count() == 0
    assert scores.count() == scored.count()
