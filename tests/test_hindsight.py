"""Reports beside what was known when they were entered, and equipment taken along together."""

import itertools
import math
import random

import pytest

from caseledger.plans import combinations, hindsight
from caseledger.plans.registry import Registry
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    assert_same(hindsight.reports_as_known_then(spark, source), hindsight.REPORTS_AS_KNOWN_THEN_SQL, source)


def every_combination(baskets, least):
    """All sets of items that enough baskets have, counted one by one."""
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in itertools.combinations(sorted(basket, key=lambda i: (i[0].encode(), i[1])), size):
                counts[items] = counts.get(items, 0) + 1
    share = lambda items: counts[items] / len(baskets)
    return {
        items: (n, share(items) / math.prod(share((i,)) for i in items)) for items, n in counts.items() if len(items) > 1 and n >= least
    }


def check(found, baskets, least):
    expected = every_combination(baskets, least)
    got = {tuple(tuple(i) for i in r["items"]): (r.n_operations, r.lift) for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(lift) for k, (n, lift) in expected.items())
    return got


@pytest.mark.parametrize("per_mille", [1, 50])
def test_combinations_equal_a_full_count(spark, per_mille):
    rng = random.Random(per_mille)
    items = [("Åra", 1), ("Åra", 12), ("rope: long", 2), ("rope", -3), ("Öga", 2), ("axe", 7)]
    baskets = [rng.sample(items, rng.randint(1, 5)) for _ in range(90)]
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<struct<name:string,nr:smallint>>")
    assert check(combinations.frequent_combinations(rows, per_mille), baskets, 2 if per_mille == 1 else 5)
    assert combinations.frequent_combinations(rows.limit(0)).count() == 0


def test_combinations_of_stored_operations(spark, odd_dir):
    baskets = {}
    for r in Registry(spark, odd_dir).table("operation_finished").collect():
        baskets.setdefault((r.code_name, r.op_type, r.start_date, r.incident_name), set()).add((r.equipment_name, r.equipment_nr))
    least = max(2, -(-len(baskets) // 1000))
    check(combinations.equipment_combinations(spark, odd_dir), list(baskets.values()), least)
