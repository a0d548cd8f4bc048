"""Operations and reports for outside analysis, with leaders and agents unrecognisable.

Each person's code and number become one id, a keyed digest (HMAC-SHA-256) of role, number and
code.  Equal persons keep equal ids in all published tables, while nobody without the secret can
find out whom an id stands for by trying all codes and numbers.  Spark's event logs hold the
plans, and these the key: guard them as well as the secret itself.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.plans.jobs import current_operations
from caseledger.plans.registry import Registry

SECRET_CONF = "caseledger.pseudonym.secret"
SECRET_TABLE = "pseudonym_secret"  # beside the published tables' folder, never in it
FREE_TEXT = ("title", "comment", "body")  # may name people
BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_digest(message: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text, in hex."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def pseudonymised(rows: DataFrame, secret: str) -> DataFrame:
    """Rows with ``leader_id`` and ``agent_id`` in place of codes and numbers; null where either part is."""
    columns = []
    for c in rows.columns:
        role, _, part = c.partition("_")
        if role not in ("leader", "agent"):
            columns.append(F.col(c))
        elif part == "code":
            person = F.concat(F.lit(f"{role}:"), F.col(f"{role}_nr").cast("string"), F.lit(":"), F.col(c))
            columns.append(keyed_digest(person, secret).alias(f"{role}_id"))
    return rows.select(*columns)


def secret_of(reg: Registry) -> str:
    """The session's secret, or else one drawn at random and kept with the registry."""
    if named := reg.spark.conf.get(SECRET_CONF, None):
        return named
    if not reg.store.exists(SECRET_TABLE):
        reg.store.write(reg.spark.createDataFrame([(secrets.token_hex(32),)], "secret string"), SECRET_TABLE)
    return reg.store.read(SECRET_TABLE).first()[0]


def pseudonymised_registry(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Publish finished and ongoing operations and reports; the published finished operations."""
    reg = Registry(spark, source_dir)
    secret = secret or secret_of(reg)
    ongoing, reports = reg.table("operation_ongoing"), reg.table("report").drop(*FREE_TEXT)
    finished = current_operations(spark, source_dir)
    for name, rows in (("operation_finished", finished), ("operation_ongoing", ongoing), ("report", reports)):
        reg.store.write(pseudonymised(rows, secret), f"published/{name}")
    return reg.store.read("published/operation_finished")
