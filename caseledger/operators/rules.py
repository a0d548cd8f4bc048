"""Row rules as DataFrame functions: conforming, appending by name, defaults, end-date
repair and the audit stamp.  Each is one projection, so Spark fuses them with the scan
and the checks that follow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.functions.dates import clamp_end_date, is_clamped, lenient_date
from caseledger.functions.numbers import SMALLINT, TINYINT
from caseledger.functions.text import too_wide


def fill_default(df: DataFrame, col: str, value) -> DataFrame:
    """Replace a NULL (explicit or from a missing column) by ``value``; other values stay."""
    if col not in df.columns:
        return df.withColumn(col, F.lit(value))
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def repair_end_dates(df: DataFrame, start: str = "start_date", end: str = "end_date", weeks: int = 5) -> DataFrame:
    """Read start and end leniently and cut ends more than ``weeks`` week numbers after
    the start to start + 7 * weeks days; adds ``clamped``."""
    d = df.withColumn(start, lenient_date(start)).withColumn(end, lenient_date(end))
    return d.withColumn("clamped", is_clamped(start, end, weeks)).withColumn(end, clamp_end_date(start, end, weeks))


def insert_by_name(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` followed by ``rows`` matched by column name; columns that ``rows``
    lacks are NULL, and columns only ``rows`` has are dropped."""
    cols = []
    for f in target.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.unionByName(rows.select(*cols))


def conform(
    df: DataFrame,
    schema: T.StructType,
    widths: Mapping[str, int] | None = None,
    tinyint: tuple[str, ...] = (),
    smallint: tuple[str, ...] = (),
) -> DataFrame:
    """Select ``schema``'s columns by name with their types, and flag what does not fit.

    Adds ``type_flags``: the names of columns whose value is too wide, outside its small
    integer range or not convertible to the declared type.  Values that do not convert
    become NULL rather than failing the job.
    """
    widths = dict(widths or {})
    cols, flags = [], []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        converted = src.try_cast(f.dataType) if f.name in df.columns else src.cast(f.dataType)
        cols.append(converted.alias(f.name))
        bad = src.isNotNull() & converted.isNull()
        if f.name in widths:
            bad = bad | too_wide(src, widths[f.name])
        if f.name in tinyint:
            bad = bad | ~converted.between(*TINYINT)
        if f.name in smallint:
            bad = bad | ~converted.between(*SMALLINT)
        flags.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f.name)))
    return df.select(*cols, F.array_compact(F.array(*flags)).alias("type_flags"))


def audit_rows(accepted: DataFrame, user: Column | str, at: Column | str, cols: tuple[str, ...]) -> DataFrame:
    """One log row per accepted row: who, when, and the logged columns."""
    u = F.col(user) if isinstance(user, str) else user
    t = F.col(at) if isinstance(at, str) else at
    return accepted.select(u.alias("user_name"), t.alias("logged_at"), *cols)


def session_stamp() -> tuple[Column, Column]:
    """The session's user and the current time, for logs written without feed stamps."""
    return F.current_user(), F.current_timestamp().cast("timestamp_ntz")
