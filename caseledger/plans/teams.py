"""Teams of agents: connected components of the who-served-with-whom graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.graph import connected_components, star_edges
from caseledger.operators.operations import IDENTITY, operation_rows
from caseledger.sources.tables import Tables


def collaboration_components(finished: DataFrame) -> DataFrame:
    """Per agent: the smallest member (by code, then nr) of its team and the team's size."""
    present = F.col("agent_code").isNotNull() & F.col("agent_nr").isNotNull()
    node = F.struct(F.col("agent_code").alias("code"), F.col("agent_nr").alias("nr"))
    nodes = finished.where(present).select(node.alias("node")).distinct()
    members = (
        operation_rows(finished, "agent_code", "agent_nr")
        .where(present)
        .select(*IDENTITY, node.alias("node"))
        .distinct()
    )
    comps = connected_components(nodes, star_edges(members, list(IDENTITY)))
    return comps.select(
        F.col("node.code").alias("agent_code"),
        F.col("node.nr").alias("agent_nr"),
        F.col("label.code").alias("component_code"),
        F.col("label.nr").alias("component_nr"),
        F.col("size").alias("component_size"),
    )


def agent_collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return collaboration_components(Tables(spark, source_dir).operation_finished)
