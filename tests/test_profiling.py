"""References nobody declared, and columns that determine others."""

import itertools
import random

import pytest

from caseledger.plans import profiling
from caseledger.plans.registry import Registry
from caseledger.session import materialize
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_references_match_reference_sql(spark, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    assert_same(profiling.undeclared_references(spark, source), profiling.UNDECLARED_REFERENCES_SQL, source)


def every_dependency(rows, columns):
    """All smallest determinants, each column set tried on its own."""
    found = {}
    for a, dependent in enumerate(columns):
        others = [i for i in range(len(columns)) if i != a]
        for size in range(1, len(columns)):
            for chosen in itertools.combinations(others, size):
                names = tuple(columns[i] for i in chosen)
                if any(set(smaller) <= set(names) for smaller, d in found if d == dependent):
                    continue
                values = [(tuple(r[i] for i in chosen), r[a]) for r in rows if r[a] is not None and all(r[i] is not None for i in chosen)]
                if values and len({v for v, _ in values}) == len(set(values)):
                    found[names, dependent] = (len(values), len({v for v, _ in values}))
    return found


def found_in(df):
    return {(tuple(names), dependent): (n_rows, n_values) for names, dependent, n_rows, n_values in profiling.dependencies(df)}


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_equal_a_full_search(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        a, b, c = rng.randrange(6), rng.randrange(5), rng.choice("xyzÅ")
        rows.append((a, b, c, a * b % 4, f"{'long ' * 20}{b}{c}", rng.choice([None, 1, 2]), None))
    schema = "a int, b int, c string, d int, e string, f int, g int"
    df = spark.createDataFrame(rows, schema)
    expected = every_dependency(rows, "abcdefg")
    assert expected and found_in(df) == expected
    assert found_in(df.limit(0)) == {}


@pytest.mark.parametrize("hot_rows", [10, 15, 1000])
def test_dependencies_across_blocks_equal_a_full_search(spark, monkeypatch, hot_rows):
    # Few rows a block, and columns with frequent values that lay out none.
    monkeypatch.setattr(profiling, "BLOCK_ROWS", 16)
    monkeypatch.setattr(profiling, "HOT_ROWS", hot_rows)
    rng = random.Random(7)
    rows = []
    for _ in range(120):
        a, b = rng.randrange(40), rng.choice([None, *range(12)])
        rows.append((a, b, None if b is None else b * b % 7, rng.randrange(3), f"{a % 9}", rng.randrange(30)))
    expected = every_dependency(rows, "abcdef")
    assert expected and found_in(spark.createDataFrame(rows, "a int, b int, c int, d int, e string, f int")) == expected


def test_rows_are_moved_once_per_layout_and_not_per_column_set(spark, monkeypatch):
    monkeypatch.setattr(profiling, "BLOCK_ROWS", 1000)
    written = []
    monkeypatch.setattr(profiling, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    rows = spark.range(3000).selectExpr("id AS a", *[f"CAST(xxhash64(id, {i}) % 40 AS int) AS c{i}" for i in range(7)])
    assert len(profiling.dependencies(rows)) > 7
    assert "profiled" in written and written.count("column-blocks") <= len(rows.columns)


@pytest.mark.parametrize("name", ["leader", "equipment", "incident"])
def test_dependencies_of_stored_tables(spark, odd_dir, name):
    table = Registry(spark, odd_dir).table(name)
    columns = sorted(table.columns)
    rows = [tuple(r) for r in table.select(*columns).collect()]
    assert found_in(table) == every_dependency(rows, columns)
