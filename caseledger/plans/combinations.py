"""Equipment that is often taken along together, found by growing frequent patterns."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.plans.registry import Registry
from caseledger.session import materialize
from caseledger.sources.tables import OPERATION_IDENTITY

LEAST_OPERATIONS = 2


def frequent_combinations(operations: DataFrame, per_mille: int = 1) -> DataFrame:
    """Sets of two or more items that enough operations have, with their count and lift.

    ``operations`` has one row per operation, with its different ``items`` as an array of
    (name, nr).  Enough are two operations, and ``per_mille`` thousandths of all.  The lift
    compares a set's share of all operations with the product of its items' shares.
    """
    named = F.transform("items", lambda item: F.concat_ws(":", item["nr"].cast("string"), item["name"]))
    baskets = materialize(operations.select(named.alias("items")), "equipment-lists")
    total = baskets.count()
    schema = "items array<struct<name:string,nr:smallint>>, n_operations long, lift double"
    if not total:
        return operations.sparkSession.createDataFrame([], schema)
    least = max(LEAST_OPERATIONS, -(-total * per_mille // 1000))
    # Half a row less than the least count, since the share is rounded up to whole rows.
    found = materialize(FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets, "item-sets")
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("alone"))
    several = found.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item"))
    chance = several.join(single, "item").groupBy("items", "freq").agg(F.product(F.col("alone") / total).alias("chance"))
    item = lambda text: F.struct(
        F.substring(text, F.locate(":", text) + 1, F.char_length(text)).alias("name"), F.substring_index(text, ":", 1).cast("smallint").alias("nr")
    )
    listed = F.array_sort(F.transform("items", item))
    return chance.select(listed.alias("items"), F.col("freq").alias("n_operations"), (F.col("freq") / total / F.col("chance")).alias("lift"))


def equipment_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    item = F.struct(F.col("equipment_name").alias("name"), F.col("equipment_nr").alias("nr"))
    rows = Registry(spark, source_dir).table("operation_finished")
    return frequent_combinations(rows.groupBy(*OPERATION_IDENTITY).agg(F.collect_set(item).alias("items")))
