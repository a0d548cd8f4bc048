"""Durations with running operations, months in which activity shifted, and names a few errors apart."""

import datetime
import itertools
import math

import numpy as np
import pytest

from caseledger.operators.near_names import names_within
from caseledger.plans import lifetimes, suggestions
from caseledger.plans.registry import Registry
from oracle import duck_rows

OPERATION = "code_name string, op_type string, start_date string, end_date string, incident_name string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_reference_sql(spark, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    got = sorted(tuple(r) for r in lifetimes.operation_duration_survival(spark, source).collect())
    columns, rows = duck_rows(lifetimes.OPERATION_DURATION_SURVIVAL_SQL, source)
    order = [columns.index(c) for c in ("op_type", "days", "n_at_risk", "n_ended", "survival")]
    expected = sorted(tuple(r[i] for i in order) for r in rows)
    assert [r[:4] for r in got] == [r[:4] for r in expected] and got
    assert np.allclose([r[4] for r in got], [r[4] for r in expected], rtol=1e-12, atol=1e-15)


def test_survival_of_a_worked_case(spark):
    finished = [("A01", "x", "2020-01-01", "2020-01-03", "i"), ("A02", "x", "2020-1-1", "2020-01-03", "i")]
    finished += [("A03", "x", "2020-01-01", "2020-01-06", "i"), ("A03", "x", "2020-01-01", "2020-01-02", "i")]
    finished += [("A04", "x", "2020-01-01", "unknown", "i")]  # no duration, though also listed as ongoing
    ongoing = [("A05", "x", "2020-01-01", "2030-01-01", "i"), ("A05", "x", "2020-01-01", None, "i"), ("A04", "x", "2020-01-01", None, "i")]
    ongoing += [("A06", "x", "2020-01-09", None, "i"), ("A07", "x", "2021-01-01", None, "i"), ("A01", "x", "2020-01-01", None, "i")]
    make = lambda rows: spark.createDataFrame(rows, OPERATION)
    rows = lifetimes.duration_survival(make(finished), make(ongoing), datetime.date(2020, 1, 10)).orderBy("days").collect()
    # After two days two of four long enough have ended; after five, one of two.
    assert [tuple(r) for r in rows] == [("x", 2, 4, 2, 0.5), ("x", 5, 2, 1, 0.25)]


def smallest_cost(counts: np.ndarray, least: int) -> float:
    """The best cut among all there are."""
    n, price = len(counts), 3 * math.log(len(counts)) * np.mean(np.diff(counts) ** 2) / 2
    costs = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                costs.append(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts))
    return min(costs)


@pytest.mark.parametrize("seed", range(12))
def test_periods_have_the_smallest_cost(seed):
    rng = np.random.default_rng(seed)
    levels = rng.integers(0, 12, 3).repeat(rng.integers(4, 9, 3))
    counts = rng.poisson(levels).astype(float)
    if len(counts) < 12 or len(set(counts)) == 1:
        assert lifetimes.best_periods(counts) == [0]
        return
    edges = [*lifetimes.best_periods(counts), len(counts)]
    parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
    assert min(map(len, parts)) >= 6
    price = 3 * math.log(len(counts)) * np.mean(np.diff(counts) ** 2) / 2
    assert sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts) == pytest.approx(smallest_cost(counts, 6))


def test_a_lasting_shift_is_found_and_gaps_count_as_zero(spark):
    rows = []
    for month in range(30):
        if month in (3, 9):
            continue
        n = 2 + month % 2 if month < 15 else 9 + month % 2
        date = f"{2020 + month // 12}-{month % 12 + 1}-{1 + month % 20}"
        rows += [(f"A{i:02d}", "x", date, None, "i") for i in range(n)] * 2
    rows += [("B01", "short", "2020-11-30", None, "i"), ("B02", "short", "2021-01-01", None, "i"), ("B03", None, "2021-01-01", None, "i")]
    whole = spark.createDataFrame(rows, OPERATION)
    got = sorted(tuple(r) for r in lifetimes.change_points(whole.where("code_name < 'A02'"), whole).collect())
    first, later, short = [r for r in got if r[0] == "x"][0], [r for r in got if r[0] == "x"][1], got[0]
    day = datetime.date
    assert len(got) == 3 and short == ("short", day(2020, 11, 1), day(2021, 1, 1), 2, pytest.approx(2 / 3))
    assert first[1:4] == (day(2020, 1, 1), day(2021, 3, 1), sum(2 + m % 2 for m in range(15) if m not in (3, 9)))
    assert later[1:3] == (day(2021, 4, 1), day(2022, 6, 1)) and later[4] == pytest.approx(later[3] / 15)


def errors_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_within_two_errors_equal_all_pairs(spark):
    names = ["", "a", "ab", "Åsbrand 1", "åsbrand 12", "Asbrand 1", " Åsbrand 1", "Åsbrand 1  ", "sbrandÅ 1", "Åbsrand 1", "Åsbrand", "brand 1", "x" * 40]
    others = ["Åsbrand 1", "b", "Åsbrand 123", "𝔸sbrand 1", "Åsbrand 2", "aab", "x" * 42, "x" * 43]
    make = lambda found: spark.createDataFrame([(n,) for n in found] + [(None,)], "name string")
    got = {tuple(r) for r in names_within(make(names), make(others)).collect()}
    fold = lambda n: n.rstrip(" ").lower()
    expected = {(a, b, errors_between(fold(a), fold(b))) for a in names for b in others}
    assert got == {p for p in expected if p[2] <= 2} and len(got) > 15


def test_suggestions_equal_all_pairs(spark, odd_dir):
    reg = Registry(spark, odd_dir)
    accepted = [r.name for r in reg.table("incident").collect()]
    used = {}
    for table in suggestions.REFERRING:
        for r in reg.feeds.get(table).select("incident_name").collect():
            used[r[0]] = used.get(r[0], 0) + 1
    missing = sorted((n for n in used if n is not None and n not in set(accepted)))[::7]
    got = {tuple(r) for r in suggestions.incident_name_suggestions(spark, odd_dir).collect() if r.incident_name in missing}
    fold = lambda n: n.rstrip(" ").lower()
    expected = set()
    for name in missing:
        for a in accepted:
            if abs(len(name.rstrip(" ")) - len(a.rstrip(" "))) <= 2 and errors_between(fold(name), fold(a)) <= 2:
                expected.add((name, a, errors_between(fold(name), fold(a)), used[name]))
    assert got == expected and got
