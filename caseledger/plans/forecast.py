"""Predicting whether an operation succeeds from what is known when it starts.

One row per operation carries features known at its start: its type, planned span,
team size, the leader's and agents' success rates on training
operations, and the agents' competence.  A logistic regression from Spark ML (features
standardized, lightly regularized) is trained on operations that started before a
cut-off date and scores the labelled operations from that date on; the same model
forecasts ongoing operations.

Rates are target encodings computed on training operations only, so no test label
reaches a feature.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.operations import IDENTITY, operation_rows
from caseledger.plans.registry import Registry
from caseledger.session import enough_tasks, materialize
from caseledger.sources.storage import TableStore
from caseledger.sources.tables import Tables, table_path

TRAIN_BEFORE = datetime.date(2024, 1, 1)
PRIOR_WEIGHT = 20.0  # pseudo-operations pulling a rate towards the overall mean

# Competence levels as agents enter them (lower-cased and trimmed), with a rank.
COMPETENCE_RANK = {"novice": 1, "low": 2, "medium": 3, "mellan": 3, "high": 4, "hög": 4, "expert": 5}

NUMERIC = [
    "span_days", "team_size", "leader_rate", "agent_rate_mean", "agent_rate_min",
    "agent_rate_max", "competence_mean", "competence_min", "start_month",
]


def _competence(field_agent: DataFrame) -> DataFrame:
    level = F.lower(F.trim(F.col("competence")))
    rank = F.lit(None).cast("double")
    for name, r in COMPETENCE_RANK.items():
        rank = F.when(level == name, F.lit(float(r))).otherwise(rank)
    return field_agent.groupBy(F.col("code").alias("agent_code"), F.col("nr").alias("agent_nr")).agg(
        F.avg(rank).alias("competence")
    )


def operation_frame(rows: DataFrame) -> DataFrame:
    """One row per operation: identity, label (when known), span, leader and team (its distinct agents)."""
    ops = operation_rows(rows, "end_date", "agent_code", "agent_nr", "leader_code", "leader_nr")
    # Rows of an operation meet first, so that its distinct agents need no move of their own.
    placed = ops.repartition(*enough_tasks(rows.sparkSession, rows.count()), *IDENTITY)
    agent = F.when(F.col("agent_code").isNotNull() & F.col("agent_nr").isNotNull(), F.struct("agent_code", "agent_nr"))
    success = F.min("success") if "success" in ops.columns else F.lit(None).cast("int")
    out = placed.groupBy(*IDENTITY).agg(
        F.max("end_date").alias("planned_end"),
        F.collect_set(agent).alias("team"),
        F.min(F.struct("leader_code", "leader_nr")).alias("leader"),
        success.alias("min_success"),
    )
    return out.select(
        *IDENTITY,
        F.when(F.col("min_success").isNotNull(), (F.col("min_success") == 1).cast("double")).alias("label"),
        F.datediff("planned_end", "start_date").cast("double").alias("span_days"),
        F.month("start_date").cast("double").alias("start_month"),
        F.size("team").alias("team_size"), "team", "leader.leader_code", "leader.leader_nr",
    )


FOLDS = 5


def _fold() -> F.Column:
    """The cross-fitting fold of an operation, fixed by a hash of its identity."""
    return F.pmod(F.xxhash64(*IDENTITY), F.lit(FOLDS)).cast("int")


def _member_stats(labelled: DataFrame, member: list[str]) -> DataFrame:
    """Per member and fold: labelled training operations ``n_f`` and successes ``s_f``,
    with the member's totals ``s`` and ``n`` over all folds."""
    by_fold = labelled.groupBy(*member, _fold().alias("fold")).agg(
        F.sum("label").alias("s_f"), F.count(F.lit(1)).alias("n_f")
    )
    totals = by_fold.groupBy(*member).agg(F.sum("s_f").alias("s"), F.sum("n_f").alias("n"))
    return by_fold.join(totals, member)


def _smoothed(s: F.Column, n: F.Column, prior: float) -> F.Column:
    return (s + F.lit(PRIOR_WEIGHT * prior)) / (n + F.lit(PRIOR_WEIGHT))


class SuccessFeatures:
    """Feature builder fitted on the training operations of a finished feed.

    Rates are cross-fitted: a training operation sees rates computed without the
    operations of its own fold, so the model learns how far rates measured on other
    operations carry over, which is what it meets on held-out and ongoing operations.
    """

    def __init__(self, finished: DataFrame, field_agent: DataFrame, train_before: datetime.date = TRAIN_BEFORE):
        self.train_before = train_before
        # Rates and features read these several times; the feed is grouped once.
        self.finished = finished
        self.ops = materialize(operation_frame(finished), "operations")
        labelled = self.ops.where(self._in_training())
        self.prior = labelled.agg(F.avg("label").alias("p")).first()["p"] or 0.5
        members = labelled.select(*IDENTITY, "label", F.inline("team"))
        self.agent_stats = materialize(_member_stats(members, ["agent_code", "agent_nr"]), "agent-rates")
        self.leader_stats = materialize(_member_stats(labelled, ["leader_code", "leader_nr"]), "leader-rates")
        self.competence = _competence(field_agent)

    def _in_training(self) -> F.Column:
        return (F.col("start_date") < F.lit(self.train_before)) & F.col("label").isNotNull()

    def _rate(self, keyed: DataFrame, stats: DataFrame, member: list[str], name: str) -> DataFrame:
        totals = stats.select(*member, "s", "n").distinct()
        own_fold = stats.select(*member, "fold", "s_f", "n_f")
        out = keyed.join(totals, member, "left").join(own_fold, [*member, "fold"], "left")
        s = F.coalesce("s", F.lit(0.0)) - F.coalesce("s_f", F.lit(0.0))
        n = F.coalesce("n", F.lit(0.0)) - F.coalesce("n_f", F.lit(0.0))
        return out.withColumn(name, _smoothed(s, n, self.prior)).drop("s", "n", "s_f", "n_f")

    def features(self, rows: DataFrame) -> DataFrame:
        ops = self.ops if rows is self.finished else operation_frame(rows)
        # A labelled training operation has its fold, others -1.
        ops = ops.withColumn("fold", F.when(self._in_training(), _fold()).otherwise(F.lit(-1)))
        facts = [c for c in ops.columns if c != "team"]
        team = ops.select(*facts, F.inline_outer("team"))
        team = self._rate(team, self.agent_stats, ["agent_code", "agent_nr"], "agent_rate")
        team = team.join(self.competence, ["agent_code", "agent_nr"], "left")
        rate = F.when(F.col("agent_code").isNotNull(), F.col("agent_rate"))
        # What is known of an operation goes along, so that nothing is joined to it afterwards.
        out = team.groupBy(*facts).agg(
            F.avg(rate).alias("agent_rate_mean"),
            F.min(rate).alias("agent_rate_min"),
            F.max(rate).alias("agent_rate_max"),
            F.avg("competence").alias("competence_mean"),
            F.min("competence").alias("competence_min"),
        )
        out = self._rate(out, self.leader_stats, ["leader_code", "leader_nr"], "leader_rate")
        out = out.select(*IDENTITY, "label", F.col("op_type").alias("op_type_cat"),
                         *[F.col(c).cast("double").alias(c) for c in NUMERIC])
        return out.na.fill({c: -1.0 for c in NUMERIC})


def success_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="op_type_cat", outputCol="op_type_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["op_type_idx"], outputCols=["op_type_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["op_type_vec", *NUMERIC], outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def p_success(scored: DataFrame) -> DataFrame:
    return scored.select(
        *IDENTITY, F.element_at(vector_to_array("probability"), 2).cast("double").alias("p_success")
    )


def train_and_score(finished: DataFrame, field_agent: DataFrame, train_before: datetime.date = TRAIN_BEFORE):
    """(fitted model, feature builder, test scores with labels)."""
    feats = SuccessFeatures(finished, field_agent, train_before)
    frame = materialize(feats.features(finished).where(F.col("label").isNotNull()), "features")
    train = frame.where(F.col("start_date") < F.lit(train_before))
    test = frame.where(F.col("start_date") >= F.lit(train_before))
    model = success_pipeline().fit(train)
    scored = model.transform(test)
    return model, feats, scored


def _model_name(store: TableStore, source_dir: str) -> str:
    """Where the model of these feeds is kept; changed feeds have another place."""
    stamps = [store.stamp(table_path(source_dir, name))[:16] for name in ("operation_finished", "field_agent")]
    return f"models/operation_success/{'-'.join(stamps)}"


def operation_success_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on operations before the cut-off, save the model, score later labelled ones."""
    t = Tables(spark, source_dir)
    model, _, scored = train_and_score(t.operation_finished, t.field_agent)
    store = Registry(spark, source_dir).store
    model.write().overwrite().save(store.path(_model_name(store, source_dir)))
    return p_success(scored)


def ongoing_success_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast success for ongoing operations that have no finished rows yet.

    A model trained on these very feeds is used again; otherwise one is trained.
    """
    t = Tables(spark, source_dir)
    store = Registry(spark, source_dir).store
    name = _model_name(store, source_dir)
    if store.holds_model(name):
        model, feats = PipelineModel.load(store.path(name)), SuccessFeatures(t.operation_finished, t.field_agent)
    else:
        model, feats, _ = train_and_score(t.operation_finished, t.field_agent)
        model.write().overwrite().save(store.path(name))
    frame = feats.features(t.operation_ongoing).join(feats.ops.select(*IDENTITY), list(IDENTITY), "left_anti")
    return p_success(model.transform(frame))
