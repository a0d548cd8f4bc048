"""Suggestions for stewards who mend references that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.near_names import names_within
from caseledger.plans.registry import Registry
from caseledger.session import materialize

REFERRING = ("operation_finished", "operation_ongoing", "report", "observation")


def name_suggestions(accepted: DataFrame, feeds: list[DataFrame], errors: int = 2) -> DataFrame:
    """Per missing incident name, every accepted name at most ``errors`` typing errors away.

    ``n_rows`` counts the feeds' rows that carry the missing name.
    """
    used = reduce(DataFrame.unionByName, [f.select("incident_name") for f in feeds])
    counts = used.where(F.col("incident_name").isNotNull()).groupBy("incident_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = accepted.select("name")
    missing = materialize(counts.join(names, F.col("incident_name") == F.col("name"), "left_anti"), "missing-names")
    near = names_within(missing.select(F.col("incident_name").alias("name")), names, errors)
    found = near.withColumnsRenamed({"left_name": "incident_name", "right_name": "suggested_name"})
    return found.join(missing, "incident_name").select("incident_name", "suggested_name", "distance", "n_rows")


def incident_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    reg = Registry(spark, source_dir)
    return name_suggestions(reg.table("incident"), [reg.feeds.get(t) for t in REFERRING])
