"""Merkle manifest of a table: a digest for each tree of rows, one over all trees, and proofs.

Rows are leaves.  Within a tree they stand in order, and every ``ARITY`` consecutive nodes
hash to one node of the next level until one is left.  The roots of all trees, in order of
the trees' names, form a last tree in the same way.

Only every ``LEVELS``-th level is stored.  To extract proofs, each aligned subtree between
two stored levels is worked out again from its lower end: its nodes give every leaf's
siblings and are then forgotten.  So a task holds at most ``SPAN`` nodes of one subtree, and
a tree that holds most of the rows is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from caseledger.session import materialize

ARITY = 8
LEVELS = 3  # from one stored level to the next
SPAN = ARITY**LEVELS
STEP = StructType([StructField("before", StringType()), StructField("after", StringType())])
NODE = "tree string, pos long, size long, digest string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else ``<bytes>:<value>``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def regrown(nodes: list[str], whole: bool) -> list[list[str]]:
    """Stored nodes and the levels above them, up to the next stored level, or to the root of a whole tree."""
    levels = [nodes]
    while len(levels) <= LEVELS and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        runs = ["".join(below[i : i + ARITY]) for i in range(0, len(below), ARITY)]
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands before and after the node's line of parents, level by level."""
    steps = []
    for nodes in levels[:-1]:
        first = at - at % ARITY
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + ARITY])))
        at //= ARITY
    return steps


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in their ``tree`` and the tree's ``size``.

    The sorted rows are stored, so that places are counted by file and never in one task.
    """
    by = ["tree", *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
    )
    stored = materialize(placed, "manifest-leaves")
    runs = stored.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = stored.join(shifts, ["tree", "part"])
    return joined.withColumn("pos", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def subtree() -> Column:
    return F.floor(F.col("pos") / SPAN).alias("subtree")


def next_stored(nodes: pa.Table) -> pa.Table:
    """The node above one aligned subtree."""
    nodes = nodes.sort_by("pos")
    tree, pos, size = (nodes[c][0].as_py() for c in ("tree", "pos", "size"))
    top = regrown(nodes["digest"].to_pylist(), size <= SPAN)[-1][0]
    return pa.table({"tree": [tree], "pos": [pos // SPAN], "size": [-(-size // SPAN)], "digest": [top]})


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels from the leaves up, and every tree's root with the ``level`` it stands on."""
    stored = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(stored) == 1:
        open_nodes = stored[-1] if len(stored) == 1 else stored[-1].where("size > 1")
        columns = open_nodes.select("tree", "pos", "size", "digest", subtree())
        stored.append(materialize(columns.groupBy("tree", "subtree").applyInArrow(next_stored, NODE), "manifest-level"))
        largest = -(-largest // SPAN)
    roots = stored[1].where("size = 1").withColumn("level", F.lit(1))
    for level, nodes in enumerate(stored[2:], 2):
        roots = roots.unionByName(nodes.where("size = 1").withColumn("level", F.lit(level)))
    return stored, roots


def extended(nodes: DataFrame, above: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of ``nodes`` with their ``proof`` and ``roots``, given those of the nodes above."""
    fields = [nodes.select(*kept).schema[c] for c in kept]
    schema = StructType([*fields, StructField("proof", ArrayType(STEP)), StructField("roots", ArrayType(StringType()))])
    arrow = to_arrow_schema(schema)

    def run(lower: pa.Table, upper: pa.Table) -> pa.Table:
        lower = lower.sort_by("pos")
        levels = regrown(lower["digest"].to_pylist(), lower["size"][0].as_py() <= SPAN)
        rest = [(step["before"], step["after"]) for step in upper["proof"][0].as_py()]
        proofs = pa.array([siblings(levels, i) + rest for i in range(len(lower))], arrow.field("proof").type)
        roots = pa.array([upper["roots"][0].as_py()] * len(lower), arrow.field("roots").type)
        return pa.table([*[lower[c] for c in kept], proofs, roots], schema=arrow)

    groups = nodes.select("*", subtree()).groupBy("tree", "subtree")
    return groups.cogroup(above.groupBy("tree", "pos")).applyInArrow(run, schema)


def proofs(stored: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of all leaves with ``proof`` and ``roots``, from those of the trees' roots down."""
    at = lambda level: tops.where(F.col("level") == level).select("tree", "pos", "proof", "roots")
    above = at(len(stored) - 1)
    for level in range(len(stored) - 2, 0, -1):
        above = extended(stored[level].where("size > 1"), above, ["tree", "pos"]).unionByName(at(level))
    return extended(stored[0], above, kept)


def merkle_proofs(rows: DataFrame, leaf: Column, carried: Column, tree_col: str, id_col: str) -> DataFrame:
    """Per row: ``row`` (the ``carried`` struct), ``leaf``, ``proof`` and ``roots``.

    ``tree_col`` names a row's tree; null is a tree of its own and comes first.  Leaves stand
    in order of ``id_col``, nulls first, and rows that share an id in order of their digest;
    equal rows are leaves of their own.  ``proof`` has one step for each level, with the
    siblings ``before`` and ``after`` the node, from the leaf's level up.  ``roots`` are those
    of the row's tree and of all trees.  A tree of one leaf has that leaf as its root.
    Without rows there is no proof.
    """
    name = F.col(tree_col).cast("string")
    named = F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))
    leaves = numbered(
        rows.select(named.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), carried.alias("row")), ["id", "digest"]
    )
    stored, subroots = grow(leaves)
    of_trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("tree", "pos", "level").alias("row"))
    upper, root = grow(numbered(of_trees, ["name"]))
    none = F.array().cast(ArrayType(STEP))
    top = root.select("tree", "pos", "level", none.alias("proof"), F.array("digest").alias("roots"))
    subtops = proofs(upper, top, ["row", "digest"]).select("row.*", "proof", F.concat(F.array("digest"), "roots").alias("roots"))
    return proofs(stored, subtops, ["row", "digest"]).withColumnRenamed("digest", "leaf")
