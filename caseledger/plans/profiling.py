"""What the registry's columns say about each other.

``undeclared_references`` finds columns whose values nearly all occur in another table, which
hints at a reference that nobody declared.  ``column_dependencies`` finds the columns that
determine others, and so the facts that a table repeats.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, IntegerType, LongType, ShortType, StringType

from caseledger.plans.jobs import current_operations
from caseledger.plans.registry import BUILD_ORDER, Registry
from caseledger.session import materialize
from caseledger.sources.tables import FEED_TABLES, RAW_SCHEMAS, Tables

_INCIDENT = (("incident_name", "incident", "name"),)
_AGENT = (("agent_code", "field_agent", "code"), ("agent_nr", "field_agent", "nr"))
_LEADER = (("leader_code", "leader", "code"), ("leader_nr", "leader", "nr"))
_EQUIPMENT = (("equipment_name", "equipment", "name"), ("equipment_nr", "equipment", "nr"))
# Per table: column, the table it is declared to refer to, and the column there.
DECLARED_REFERENCES = {
    "operation_finished": _INCIDENT + _AGENT + _LEADER + _EQUIPMENT,
    "operation_ongoing": _INCIDENT + _AGENT + _LEADER + _EQUIPMENT,
    "report": _INCIDENT + _AGENT + _LEADER,
    "agent_equipment": _AGENT + _EQUIPMENT,
    "equipment": (("type_code", "equipment_type", "type_code"), ("ordinal", "equipment_type", "ordinal")),
}
DECLARED = tuple((t, *reference) for t, references in DECLARED_REFERENCES.items() for reference in references)
LEAST_PERCENT = 90  # of a column's values, since the feeds are dirty


def kind_of(data_type: DataType) -> str | None:
    """Columns are compared within a kind; dates, times and shares have none."""
    if isinstance(data_type, StringType):
        return "text"
    return "number" if isinstance(data_type, (IntegerType, LongType)) else None


def included_columns(tables: dict[str, DataFrame], percent: int = LEAST_PERCENT) -> DataFrame:
    """Ordered pairs of columns of different tables where ``percent`` % of the first's values occur in the second.

    Every value is grouped once, with the columns that hold it.  Equal lists of columns are then
    counted, so that pairs are made from few lists and not from values.
    """
    place = lambda table, c: F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"))
    parts = []
    for table, rows in tables.items():
        held = [
            F.struct(F.lit(kind).alias("kind"), F.col(f.name).cast("string").alias("value"), place(table, f.name).alias("place"))
            for f in rows.schema.fields
            if (kind := kind_of(f.dataType))
        ]
        if held:
            parts.append(rows.select(F.inline(F.array(*held))).where(F.col("value").isNotNull()).distinct())
    values = reduce(DataFrame.unionByName, parts).groupBy("kind", "value").agg(F.array_sort(F.collect_set("place")).alias("places"))
    lists = materialize(values.groupBy("places").agg(F.count(F.lit(1)).alias("n")), "value-places")
    first = lists.select("n", "places", F.explode("places").alias("a"))
    sizes = first.groupBy("a").agg(F.sum("n").alias("n_values"))
    found = first.select("n", "a", F.explode("places").alias("b")).where("a.table_name != b.table_name").groupBy("a", "b").agg(F.sum("n").alias("n_found"))
    return found.join(sizes, "a").where(F.col("n_found") * 100 >= F.col("n_values") * percent).select(
        "a.table_name", "a.column_name", F.col("b.table_name").alias("ref_table"), F.col("b.column_name").alias("ref_column"), "n_values", "n_found"
    )


def undeclared_references(spark: SparkSession, source_dir: str, percent: int = LEAST_PERCENT) -> DataFrame:
    feeds = Tables(spark, source_dir)
    names = ["table_name", "column_name", "ref_table", "ref_column"]
    found = included_columns({t: feeds.get(t) for t in FEED_TABLES}, percent)
    return found.join(spark.createDataFrame(DECLARED, names), names, "left_anti")


_VALUES_SQL = " UNION ".join(
    f"SELECT '{kind}' AS kind, '{t}' AS t, '{f.name}' AS c, CAST({f.name} AS VARCHAR) AS v FROM {t} WHERE {f.name} IS NOT NULL"
    for t in FEED_TABLES
    for f in RAW_SCHEMAS[t].fields
    if (kind := kind_of(f.dataType))
)
UNDECLARED_REFERENCES_SQL = f"""
WITH held AS ({_VALUES_SQL}), sizes AS (SELECT t, c, count(*) AS n_values FROM held GROUP BY t, c)
SELECT a.t AS table_name, a.c AS column_name, b.t AS ref_table, b.c AS ref_column, n_values, count(*) AS n_found
FROM held a JOIN held b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t JOIN sizes s ON s.t = a.t AND s.c = a.c
WHERE (a.t, a.c, b.t, b.c) NOT IN ({", ".join(map(str, DECLARED))})
GROUP BY ALL HAVING count(*) * 100 >= n_values * {LEAST_PERCENT}
"""


# --------------------------------------------------------------------------- dependencies

DEPENDENCY = "table_name string, determinant array<string>, dependent string, n_rows long, n_values long"
BLOCK_ROWS = 50_000  # rows that a task compares at once
HOT_ROWS = 1_000_000  # a column with a value on more rows lays out no blocks
BATCH = 16  # column sets without such a column that one job groups by
TRIAL_ROWS = 10_000  # of a block, compared first


def _spread(marked: np.ndarray, bits: int, up: bool) -> np.ndarray:
    """Mark all smaller (or, with ``up``, larger) sets of the marked ones; sets are bit masks."""
    marked, masks = marked.copy(), np.arange(len(marked))
    for b in range(bits):
        with_bit = masks[masks >> b & 1 == 1]
        without = with_bit ^ (1 << b)
        source, target = (without, with_bit) if up else (with_bit, without)
        marked[target] |= marked[source]
    return marked


def open_determinants(bits: int, dependent: int, refuted: Iterable[int], filled: np.ndarray) -> list[int]:
    """The smallest column sets that may still determine ``dependent``.

    ``refuted`` holds sets on which two rows agreed while differing in the dependent; ``filled``
    marks the sets that some row has whole.  The sets number two to the power of a table's columns.
    """
    no = np.zeros(1 << bits, bool)
    no[[0, *refuted]] = True
    no = _spread(no, bits, up=False)
    masks = np.arange(1 << bits)
    fits = ~no & filled[masks | 1 << dependent] & (masks >> dependent & 1 == 0)
    for b in range(bits):
        fits &= (masks >> b & 1 == 0) | no[masks & ~(1 << b)]
    return np.flatnonzero(fits).tolist()


def _open_sets(bits: int, refuters: set[int], filled: np.ndarray) -> list[list[int]]:
    """Per dependent, its open determinants; a refuter holds the columns that agree and, above them, those that differ."""
    low = (1 << bits) - 1
    return [open_determinants(bits, a, {r & low for r in refuters if r >> bits + a & 1}, filled) for a in range(bits)]


def _bits(flags: list[Column]) -> Column:
    return reduce(Column.__add__, [F.when(flag, F.lit(1 << i)).otherwise(0) for i, flag in enumerate(flags)])


def packed(table: pa.Table) -> pa.Table:
    """A block of rows as one binary value: per column, numbers that count up from 1 in place of values, 0 for null."""
    codes = []
    for c in table.column_names[1:]:
        column = table.column(c).combine_chunks()
        held = column.is_valid().to_numpy(zero_copy_only=False)
        code = np.zeros(len(column), np.int64)
        code[held] = np.unique(column.drop_null().to_numpy(zero_copy_only=False), return_inverse=True)[1] + 1
        codes.append(code)
    # Neighbours agree in many columns, and so refute many sets when they differ in one.
    order = np.lexsort(codes)
    out = io.BytesIO()
    np.savez(out, *[code[order].astype(np.min_scalar_type(int(code.max()))) for code in codes])
    return pa.table({"rows": pa.array([out.getvalue()], pa.binary())})


def compared(codes: np.ndarray, columns: int) -> tuple[set[int], list[int]]:
    """Refuters from rows of a block that agree in a column set, and per column the set's distinct values where it is filled."""
    n = len(codes)
    members = [i for i in range(n) if columns >> i & 1]
    held = (codes[members] > 0).all(axis=0)
    rows = np.flatnonzero(held)
    if not len(rows):
        return set(), [0] * n
    key, size = np.zeros(len(rows), np.int64), 1
    for i in members:
        code = codes[i] if len(rows) == len(held) else codes[i, rows]
        width = int(code.max()) + 1
        if size * width >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            size = int(key.max()) + 1
        key, size = key * width + code, size * width
    order = np.argsort(key, kind="stable")
    key, rows = key[order], rows[order]
    refuters: set[int] = set()

    def refute(one: np.ndarray, other: np.ndarray) -> None:
        agree = differ = np.zeros(len(one), np.int64)
        for i, code in enumerate(codes):
            a, b = code[one], code[other]
            both, equal = (a > 0) & (b > 0), a == b
            agree, differ = agree | (both & equal).astype(np.int64) << i, differ | (both & ~equal).astype(np.int64) << i
        refuters.update(np.unique(agree | differ << n).tolist())

    same = np.flatnonzero(key[1:] == key[:-1])
    if len(same):
        refute(rows[same], rows[same + 1])
    values = []
    for code in codes:
        filled = code[rows] > 0
        if not len(same) or filled.all():
            values.append(int(filled.sum()) - len(same))
            continue
        # Rows without this column may stand between two that differ in it.
        k, r = key[filled], rows[filled]
        alike = np.flatnonzero(k[1:] == k[:-1])
        values.append(len(k) - len(alike))
        apart = alike[code[r[alike]] != code[r[alike + 1]]]
        if len(apart):
            refute(r[apart], r[apart + 1])
    return refuters, values


def searched(codes: np.ndarray, refuters: set[int], filled: np.ndarray) -> set[int]:
    """All refuters that it takes to find the dependencies of a block on its own."""
    n, found = len(codes), set(refuters)
    # Rows that agree in all columns but one or two refute the most.
    whole = (1 << n) - 1
    largest = {s for a in range(n) for b in range(n) if (s := whole & ~(1 << a | 1 << b))}
    for rows in (codes[:, :TRIAL_ROWS], codes):
        tested = set(largest)
        for s in largest:
            found |= compared(rows, s)[0]
        while fresh := {s for sets in _open_sets(n, found, filled) for s in sets} - tested:
            tested |= fresh
            for s in fresh:
                found |= compared(rows, s)[0]
    return found - refuters


def _in_blocks(blocks: DataFrame, n: int, sets: list[int] | None, refuters: set[int], filled: np.ndarray) -> tuple[dict[int, list[int]], set[int]]:
    """Compare rows within all blocks by ``sets``, or search each block whole; distinct values per set, and refuters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                stored = np.load(io.BytesIO(block.as_py()))
                codes = np.stack([stored[name].astype(np.int32) for name in stored.files])
                found, rows = set(), []
                if sets is None:
                    found = searched(codes, refuters, filled)
                for s in sets or ():
                    more, values = compared(codes, s)
                    found |= more
                    rows.append((s, None, values))
                rows += [(None, r, [0] * n) for r in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)] if rows
                    else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()))],
                    names=["columns", "refuter", "n"],
                )

    summed = blocks.mapInArrow(run, "columns long, refuter long, n array<long>").groupBy("columns", "refuter")
    rows = summed.agg(*[F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(n)]).collect()
    return {r[0]: list(r[2:]) for r in rows if r[0] is not None}, {r[1] for r in rows if r[1] is not None}


def _by_grouping(rows: DataFrame, columns: list[str], sets: list[int]) -> tuple[dict[int, list[int]], set[int]]:
    """The same for sets of columns whose values are all frequent: partial groups are small, so rows are grouped by every set."""
    n = len(columns)
    inside = [F.col("columns").bitwiseAND(1 << i) != 0 for i in range(n)]
    known = reduce(Column.__and__, [~within | F.col(c).isNotNull() for within, c in zip(inside, columns, strict=True)])
    repeated = rows.withColumn("columns", F.explode(F.array(*map(F.lit, sets)))).where(known)
    groups = repeated.groupBy("columns", *[F.when(within, F.col(c)).alias(f"k{i}") for i, (within, c) in enumerate(zip(inside, columns, strict=True))]).agg(
        F.count(F.lit(1)).alias("n"),
        *[f(c).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (("n", F.count), ("min", F.min), ("max", F.max))],
    )
    constant = _bits([(F.col(f"n{i}") == F.col("n")) & (F.col(f"min{i}") == F.col(f"max{i}")) for i in range(n)])
    differing = _bits([F.col(f"min{i}") != F.col(f"max{i}") for i in range(n)])
    found = groups.groupBy("columns", constant.alias("agree"), differing.alias("differ")).agg(*[F.count_if(F.col(f"n{i}") > 0) for i in range(n)]).collect()
    values = {s: [0] * n for s in sets}
    for r in found:
        values[r[0]] = [a + b for a, b in zip(values[r[0]], r[3:], strict=True)]
    return values, {r[1] | r[2] << n for r in found}


def as_numbers(rows: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Every column as whole numbers that are equal exactly where its values are; per column its distinct values and the rows of the most frequent.

    Other values than whole numbers and dates are hashed, and hashed again with another seed
    should two of a column's collide, which a second hash tells.
    """
    seed = 0
    while True:
        pairs = []
        for f in rows.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
                pairs.append((c.cast("long"), F.lit(0).cast("long")))
            elif isinstance(f.dataType, DateType):
                pairs.append((F.unix_date(c).cast("long"), F.lit(0).cast("long")))
            else:
                pairs.append(tuple(F.when(c.isNotNull(), F.xxhash64(F.lit(s), c)) for s in (seed, seed + 1)))
        entries = [F.struct(F.lit(i).alias("i"), number.alias("number"), check.alias("check")) for i, (number, check) in enumerate(pairs)]
        values = rows.select(F.inline(F.array(*entries))).where("number IS NOT NULL").groupBy("i", "number")
        values = values.agg(F.count(F.lit(1)).alias("n"), (F.min("check") != F.max("check")).alias("collide"))
        found = values.groupBy("i").agg(F.count(F.lit(1)), F.max("n"), F.max("collide")).collect()
        if not any(r[3] for r in found):
            numbers = materialize(rows.select(*[number.alias(c) for c, (number, _) in zip(rows.columns, pairs, strict=True)]), "profiled")
            return numbers, {rows.columns[r[0]]: (r[1], r[2]) for r in found}
        seed += 2


def dependencies(rows: DataFrame) -> list[tuple[list[str], str, int, int]]:
    """(determinant, dependent, n_rows, n_values) for all smallest column sets that determine another column.

    Rows that agree in the whole determinant agree in the dependent; rows with a null in either
    don't count, but one row must.  Rows that share a value of a column lie in one block, so that
    blocks tell on their own about every set with this column: rows are moved once per such
    column and not per set.  One block is searched first.  Each round then tests, on all rows,
    the smallest sets that nothing has refuted yet.  Only counts and bit masks of columns reach
    the driver.
    """
    columns = sorted(rows.columns)
    rows, frequencies = as_numbers(rows.select(*columns))
    n = len(columns)
    patterns = {r[0]: r[1] for r in rows.groupBy(_bits([F.col(c).isNotNull() for c in columns])).count().collect()}
    filled = np.zeros(1 << n, bool)
    filled[list(patterns)] = True
    filled = _spread(filled, n, up=False)
    n_rows = sum(patterns.values())
    # Columns that lay out blocks, most distinct values first; few rows are one block for all sets.
    layouts = [columns.index(c) for c, (_, most) in sorted(frequencies.items(), key=lambda f: -f[1][0]) if most <= HOT_ROWS]
    small, blocks = n_rows <= BLOCK_ROWS, {}
    refuters: set[int] = set()
    tested: dict[int, list[int]] = {}
    while fresh := {s for sets in _open_sets(n, refuters, filled) for s in sets} - tested.keys():
        place = {s: -1 if small else next((c for c in layouts if s >> c & 1), None) for s in fresh}
        # Sets of one layout at a time, since what it refutes spares others.
        layout = next((c for c in (-1, *layouts) if c in place.values()), None)
        chosen = sorted(s for s in fresh if place[s] == layout)
        if layout is None:
            values, found = _by_grouping(rows, columns, chosen[:BATCH])
        elif layout not in blocks:
            number = F.lit(0) if small else F.pmod(F.xxhash64(columns[layout]), F.lit(-(-n_rows // BLOCK_ROWS)))
            part = rows if small else rows.where(F.col(columns[layout]).isNotNull())
            cut = part.select(number.alias("block"), *columns).groupBy("block").applyInArrow(packed, "rows binary")
            blocks[layout] = materialize(cut, "column-blocks")
            values, found = _in_blocks(blocks[layout].limit(1), n, None, refuters, filled)
        else:
            values, found = _in_blocks(blocks[layout], n, chosen, refuters, filled)
        tested |= values
        refuters |= found
    named = lambda s: [c for i, c in enumerate(columns) if s >> i & 1]
    count = lambda s: sum(k for held, k in patterns.items() if held & s == s)
    return [(named(s), columns[a], count(s | 1 << a), tested[s][a]) for a, sets in enumerate(_open_sets(n, refuters, filled)) for s in sets]


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted table, the columns that determine others; finished operations in their current version."""
    reg = Registry(spark, source_dir)
    found = []
    for name in BUILD_ORDER:
        rows = current_operations(spark, source_dir) if name == "operation_finished" else reg.table(name)
        found += [(name, *d) for d in dependencies(rows)]
    return spark.createDataFrame(found, DEPENDENCY)
