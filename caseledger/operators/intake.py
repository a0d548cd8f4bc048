"""The guarded insert path: repair, validate, resolve keys, quarantine.

A batch arrives as a DataFrame.  Repairs are one projection; each row then gets the
array of rule names it breaks (``reasons``).  Rows that break nothing compete for their
key in one of two ways:

* ``first_wins``: an explicit order picks one row per key, the others are rejected
  with a named reason.  Used where the feed says which row came first.
* ``collapse_copies``: exact copies collapse to one row; a key still held by rows that
  differ is rejected on all of them, because the feed gives no order to choose by.

Every input row ends up accepted, rejected (with reasons) or removed as an exact copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.session import enough_tasks, materialize

MANY_PARENTS = 300_000  # beyond these, rows meet only the references that no parent has


def any_of(*conds: Column) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def reasons_of(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules a row breaks, in rule order; empty when it breaks none."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(any_of(cond), F.lit(name)) for name, cond in rules]))


@dataclass
class IntakeResult:
    """Outcome of one batch: accepted rows, rejected rows and rule warnings."""

    accepted: DataFrame
    rejected: DataFrame
    warnings: DataFrame


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]], stage: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking some rule with their ``reasons``).

    With ``stage`` the checked rows are written to the shared folder first, so that the
    rules and the joins behind them run once for both.
    """
    tagged = df.withColumn("reasons", reasons_of(rules))
    if stage:
        tagged = materialize(tagged, "checked")
    return tagged.where(F.size("reasons") == 0).drop("reasons"), tagged.where(F.size("reasons") > 0)


def first_wins(valid: DataFrame, key: Sequence[str], order: Sequence[Column], reason: str) -> tuple[DataFrame, DataFrame]:
    """One winner per key by ``order``; losers carry ``reasons = [reason]``.

    ``order`` should end with enough columns to make it total, so reruns pick the same
    winner.  Keys are hash-partitioned once; each key's rows meet in one task, which
    holds only the rows sharing that key.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = valid.withColumn("_rank", F.row_number().over(w))
    winners = ranked.where(F.col("_rank") == 1).drop("_rank")
    losers = ranked.where(F.col("_rank") > 1).drop("_rank").withColumn("reasons", F.array(F.lit(reason)))
    return winners, losers


def check_and_compete(
    df: DataFrame, rules: Sequence[tuple[str, Column]], key: Sequence[str], order: Sequence[Column], reason: str,
    flags: Sequence[str] = (), together: Sequence[str] = (), n_rows: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """(winners, all rejected rows): ``split_valid`` and ``first_wins`` over one staged table.

    Rows that break a rule take no part in the competition; they are spread by their hash,
    since many may share a missing key.  ``flags`` are columns that only the rules need.  Rows
    that agree in ``together``, some of the key's columns, stay side by side, which packs them
    tighter.  ``n_rows`` makes tasks small enough to sort their rows in memory.
    """
    invalid = F.size("reasons") > 0
    checked = df.withColumn("reasons", reasons_of(rules)).drop(*flags)
    checked = checked.withColumn("_apart", F.when(invalid, F.xxhash64(*[F.col(c) for c in checked.columns if c != "reasons"])))
    placed = checked.repartition(*enough_tasks(df.sparkSession, n_rows), *(together or key), "_apart")
    w = Window.partitionBy(*key, "_apart").orderBy(*order)
    ranked = materialize(placed.withColumn("_rank", F.row_number().over(w)).drop("_apart"), "checked")
    winners = ranked.where(~invalid & (F.col("_rank") == 1)).drop("_rank", "reasons")
    rejected = ranked.where(invalid | (F.col("_rank") > 1)).drop("_rank")
    return winners, rejected.withColumn("reasons", F.when(invalid, F.col("reasons")).otherwise(F.array(F.lit(reason))))


def collapse_copies(valid: DataFrame, key: Sequence[str], reason: str = "repeated_key") -> tuple[DataFrame, DataFrame]:
    """Exact copies collapse; keys held by differing rows are rejected on every row."""
    w = Window.partitionBy(*key)
    counted = valid.distinct().withColumn("_variants", F.count(F.lit(1)).over(w))
    accepted = counted.where(F.col("_variants") == 1).drop("_variants")
    rejected = counted.where(F.col("_variants") > 1).drop("_variants").withColumn("reasons", F.array(F.lit(reason)))
    return accepted, rejected


def warnings_of(accepted: DataFrame, key: Sequence[str], rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per accepted row and warning rule it breaks: the key and the rule name."""
    tagged = accepted.select(*key, F.explode(reasons_of(rules)).alias("rule"))
    return tagged


def flag_missing(
    rows: DataFrame, parent_keys: DataFrame, child_cols: Sequence[str], parent_cols: Sequence[str], flag: str
) -> DataFrame:
    """Add boolean ``flag``: True when all ``child_cols`` are non-NULL and no parent has them.

    ``parent_keys`` must already be distinct on ``parent_cols`` (accepted keys are).  Parents too
    many to send to every task would have all rows moved and sorted by their reference; then
    only distinct references meet them, and rows those few that are missing.
    """
    if parent_keys.count() > MANY_PARENTS:
        references = rows.select(*child_cols).dropna().distinct()
        same = [references[c] == parent_keys[p] for c, p in zip(child_cols, parent_cols, strict=True)]
        missing = materialize(references.join(parent_keys, same, "left_anti"), "missing-parents")
        missing = missing.select(*[F.col(c).alias(f"_p{i}") for i, c in enumerate(child_cols)], F.lit(True).alias("_missing"))
        found = rows.join(missing, [rows[c] == missing[f"_p{i}"] for i, c in enumerate(child_cols)], "left")
        return found.withColumn(flag, F.col("_missing").isNotNull()).drop("_missing", *[f"_p{i}" for i in range(len(child_cols))])
    renamed = parent_keys.select(
        *[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)], F.lit(True).alias("_found")
    )
    cond = None
    for i, c in enumerate(child_cols):
        term = rows[c] == renamed[f"_p{i}"]
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, "left")
    present = F.lit(True)
    for c in child_cols:
        present = present & F.col(c).isNotNull()
    return joined.withColumn(flag, present & F.col("_found").isNull()).drop(
        "_found", *[f"_p{i}" for i in range(len(parent_cols))]
    )
