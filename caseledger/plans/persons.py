"""Leaders and field agents who are probably one person.

Names are compared by record linkage.  How often unrelated names agree is counted, not assumed:
an equal name by how common its first and last name are, a name one or two typing errors away by
how often two agents are that near.  How many leaders are also agents, and how often their names
are then mistyped, is learned by expectation maximisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.text import fold_case_rtrim
from caseledger.operators.near_names import names_within
from caseledger.session import materialize
from caseledger.sources.tables import Tables

ERRORS = 2
LEAST_PROBABILITY = 0.1  # worth a steward's look
ROUNDS = 100
STEPS = 8  # per doubling of the chance that unrelated names agree
PERSON = ("code", "nr")


def named(people: DataFrame) -> DataFrame:
    """Distinct persons with their whole ``name``; those without a first or last name are left out."""
    first, last = fold_case_rtrim("first_name"), fold_case_rtrim("last_name")
    return people.select(*PERSON, first.alias("first"), last.alias("last"), F.concat_ws(" ", first, last).alias("name")).dropna(subset=["first", "last"]).distinct()


def learned(classes: list[tuple[int, float, int]], pairs: int) -> tuple[float, list[float]]:
    """Share of pairs that are one person, and how often their names lie 0, 1, ... errors apart.

    ``classes`` holds (distance, chance that unrelated names agree so, pairs seen).
    """
    share, agree = 1 / (pairs + 1) ** 0.5, [0.9] + [0.1 / ERRORS] * ERRORS
    for _ in range(ROUNDS):
        same = [n * share * agree[d] / (share * agree[d] + (1 - share) * u) for d, u, n in classes]
        total = sum(same)
        share = min(0.5, (total + 0.01) / pairs)
        # One pair's worth of the first guess keeps a distance without pairs possible.
        agree = [(sum(s for s, c in zip(same, classes, strict=True) if c[0] == d) + (0.9 if d == 0 else 0.1 / ERRORS)) / (total + 1) for d in range(ERRORS + 1)]
    return share, agree


def same_persons(leaders: DataFrame, agents: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """Pairs of a leader and an agent who are one person with a ``probability`` of at least ``least``.

    Names are judged before persons are paired.  A name with many bearers is too common to be
    kept, so no large group is ever paired.
    """
    leaders, agents = materialize(named(leaders), "leaders"), materialize(named(agents), "agents")
    n_leaders, n_agents = leaders.count(), agents.count()
    schema = "leader_code string, leader_nr int, agent_code string, agent_nr int, leader_name string, agent_name string, distance int, probability double"
    if not n_leaders or not n_agents:
        return leaders.sparkSession.createDataFrame([], schema)
    bearers = lambda people, n: people.groupBy("name").agg(F.count(F.lit(1)).alias(n), F.first("first").alias("first"), F.first("last").alias("last"))
    led, acting = bearers(leaders, "n_leaders"), bearers(agents, "n_agents")

    # Agents are known to be different persons: how often two of them have nearly the same name.
    counts = acting.select("name", "n_agents")
    among = names_within(acting.select("name"), acting.select("name"), ERRORS).where("distance > 0")
    among = among.join(counts.withColumnsRenamed({"name": "left_name", "n_agents": "a"}), "left_name")
    among = among.join(counts.withColumnsRenamed({"name": "right_name", "n_agents": "b"}), "right_name")
    near = {r[0]: r[1] for r in among.groupBy("distance").agg(F.sum(F.col("a") * F.col("b"))).collect()}
    chance_near = [(near.get(d, 0) + 1) / (n_agents**2 + 1) for d in range(1, ERRORS + 1)]

    everyone = leaders.select("first", "last").unionByName(agents.select("first", "last"))
    share = lambda c: everyone.groupBy(c).agg((F.count(F.lit(1)) / (n_leaders + n_agents)).alias(f"{c}_share"))
    found = names_within(led.select("name"), acting.select("name"), ERRORS)
    found = found.join(led.withColumnRenamed("name", "left_name"), "left_name").join(share("first"), "first").join(share("last"), "last")
    found = found.join(counts.withColumnRenamed("name", "right_name"), "right_name")
    # Bearers shared by both rosters also bound the chance from below.
    chance = F.when(F.col("distance") == 0, F.greatest(F.col("first_share") * F.col("last_share"), (F.greatest("n_leaders", "n_agents") - 1) / (n_leaders + n_agents)))
    for d, u in enumerate(chance_near, 1):
        chance = chance.when(F.col("distance") == d, u)
    found = materialize(found.select("left_name", "right_name", "distance", "n_leaders", "n_agents", chance.alias("chance")), "near-names")

    step = F.round(F.log2("chance") * STEPS).cast("int")
    classes = found.groupBy("distance", step.alias("step")).agg(F.sum(F.col("n_leaders") * F.col("n_agents")).alias("n")).collect()
    matched, agree = learned([(r.distance, 2.0 ** (r.step / STEPS), r.n) for r in classes], n_leaders * n_agents)
    likely: Column = F.element_at(F.array(*[F.lit(matched * a) for a in agree]), F.col("distance") + 1)
    probability = likely / (likely + (1 - matched) * F.col("chance"))
    # Of all pairs with these names, at most as many are one person as the rarer side has bearers.
    judged = found.withColumn("probability", F.least(probability, 1 / F.greatest("n_leaders", "n_agents"))).where(F.col("probability") >= least)
    person = lambda people, role, side: people.select(F.col("name").alias(side), F.col("name").alias(f"{role}_name"), *[F.col(c).alias(f"{role}_{c}") for c in PERSON])
    pairs = judged.join(person(leaders, "leader", "left_name"), "left_name").join(person(agents, "agent", "right_name"), "right_name")
    return pairs.select("leader_code", "leader_nr", "agent_code", "agent_nr", "leader_name", "agent_name", "distance", "probability")


def same_person_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Tables(spark, source_dir)
    return same_persons(feeds.leader, feeds.field_agent)
