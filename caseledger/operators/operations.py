"""Operations as the registry defines them.

An operation is one distinct (code_name, op_type, start_date, incident_name), the start
read leniently; rows with a NULL part or an unreadable start belong to no operation.  It
succeeds when the smallest non-NULL success flag over all its rows is 1.

One operation spans one row per agent and equipment used, so per-operation facts are
computed with a window over the operation identity: a single shuffle on the identity,
after which any grouping that contains the identity needs no further exchange.  Large
groups (a busy agent, a hot incident) never meet in one task here, because the identity
includes the code name and start date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.dates import lenient_date

IDENTITY = ("code_name", "op_type", "start_date", "incident_name")


def operation_rows(finished: DataFrame, *extra: str) -> DataFrame:
    """Rows that belong to an operation, with the start read as a date.

    Keeps only the identity columns, ``success`` when present, and ``extra`` columns.
    ``end_date`` in ``extra`` is read leniently as well.
    """
    cols = [
        F.col("code_name"),
        F.col("op_type"),
        lenient_date("start_date").alias("start_date"),
        F.col("incident_name"),
    ]
    if "success" in finished.columns:
        cols.append(F.col("success"))
    for c in extra:
        cols.append(lenient_date(c).alias(c) if c == "end_date" else F.col(c))
    rows = finished.select(*cols)
    return rows.where(
        F.col("code_name").isNotNull()
        & F.col("op_type").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("incident_name").isNotNull()
    )


def identity_cols() -> list[Column]:
    return [F.col(c) for c in IDENTITY]


def with_operation_success(rows: DataFrame) -> DataFrame:
    """Add ``op_success``: True when the operation's smallest non-NULL flag is 1."""
    w = Window.partitionBy(*IDENTITY)
    smallest = F.min("success").over(w)
    return rows.withColumn("op_success", F.coalesce(smallest == 1, F.lit(False)))


def operation_outcomes(rows: DataFrame) -> DataFrame:
    """One row per operation with ``op_success`` and its row count ``n_rows``."""
    return rows.groupBy(*IDENTITY).agg(
        F.coalesce(F.min("success") == 1, F.lit(False)).alias("op_success"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def per_member_operations(rows: DataFrame, member: list[str]) -> DataFrame:
    """Distinct (member, operation) pairs with the operation's success.

    ``rows`` must carry ``success``; members whose key has a NULL part are dropped.
    """
    present = F.lit(True)
    for c in member:
        present = present & F.col(c).isNotNull()
    with_success = with_operation_success(rows)
    return (
        with_success.where(present)
        .groupBy(*IDENTITY, *member)
        .agg(F.max("op_success").alias("op_success"))
    )


def member_totals(rows: DataFrame, member: list[str]) -> DataFrame:
    """Per member key: distinct operations and how many of them succeeded."""
    pairs = per_member_operations(rows, member)
    return pairs.groupBy(*member).agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.count(F.when(F.col("op_success"), 1)).alias("n_successful"),
    )
