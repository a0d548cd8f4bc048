"""Numbered loads of newly entered rows, which leave the stored tables as a full intake would.

A load takes only rows entered after those of earlier loads, and what these stored.  Rows
that were refused for want of their incident are checked again once it is accepted.  The
rest follows from the order of entry: a name or number that an incident holds stays its own,
and only rows that share a key with checked ones compete again.

A load writes its tables under its own number and reads only lower ones, so repeating it, or
running it again after a failure, on the same rows changes nothing.  Accepted rows lie by the month
of their key's date, and only months that a load touches are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseledger.operators.intake import check_and_compete, first_wins, split_valid
from caseledger.plans.intake import DATED_FEEDS, incident_log_of, incident_order, incident_rules
from caseledger.plans.registry import INCIDENT_LOG, Registry

LOADED = ("incident", *DATED_FEEDS)


def _refused(rows: DataFrame, reason: str) -> DataFrame:
    return rows.withColumn("reasons", F.array(F.lit(reason)))


class Loads:
    """A series of loads into tables of their own beside the registry's rosters.

    ``series`` names the tables' folder; loads are numbered from 1.
    """

    def __init__(self, registry: Registry, series: str):
        self.registry, self.store, self.series = registry, registry.store, f"loads/{series}"
        self.rosters = {name: registry.table(name) for name in ("leader", "field_agent", "equipment")}

    def _stored(self, name: str, values: list[str] | None = None, before: int | None = None) -> DataFrame:
        """Accepted rows as fed, with their dates as read and the ``load`` that stored them.

        ``values`` picks months, or loads for incidents, which lie by load.
        """
        schema = StructType([*self.registry.feeds.get(name).schema])
        if name in DATED_FEEDS:
            for date in DATED_FEEDS[name].read:
                schema.add(date, "date")
        schema.add("load", "integer")
        if name in DATED_FEEDS:
            schema.add("month", "date")
        return self.store.read_parts(f"{self.series}/{name}", schema, values, before)

    def rows(self, name: str, after: int | None = None) -> DataFrame:
        """Accepted rows as fed, with the ``load`` that stored them; as of load ``after`` if given."""
        return self._stored(name, before=after and after + 1)

    def table(self, name: str) -> DataFrame:
        """The stored table, typed as its intake gives it."""
        rows = self.rows(name)
        return rows.select("name", "nr", "place") if name == "incident" else DATED_FEEDS[name].typed(rows)

    def quarantine(self, name: str, before: int | None = None) -> DataFrame:
        """Refused rows as fed, with their reasons."""
        path = self.store.current_path(f"{self.series}/quarantine_{name}", before)
        if path is None:
            return self.registry.feeds.get(name).limit(0).withColumn("reasons", F.array().cast("array<string>"))
        return self.store.spark.read.parquet(path)

    def load(self, number: int, fresh: dict[str, DataFrame]) -> None:
        """Store load ``number``: ``fresh`` has the newly entered rows of every feed in ``LOADED``."""
        self._load_incidents(number, fresh["incident"])
        incidents = self.rows("incident", after=number)
        arrived = incidents.where(F.col("load") == number).select(F.col("name").alias("incident_name"))
        parents = self.rosters | {"incident": incidents}
        for name in DATED_FEEDS:
            self._load_dated(number, name, fresh[name], parents, arrived)

    def _load_incidents(self, number: int, fresh: DataFrame) -> None:
        held, refused = self._stored("incident", before=number), self.quarantine("incident", number)
        # A name is taken by its first valid row, even if that lost its number to another name.
        lost_nr = refused.where(F.array_contains("reasons", "repeated_nr"))
        names = held.select("name").unionByName(lost_nr.select("name")).distinct()
        order = incident_order(fresh)
        first, bad = check_and_compete(fresh, incident_rules(), ["name"], order, "repeated_name")
        new_name = first.join(names, "name", "left_anti").select(*fresh.columns)
        free = new_name.join(held.select("nr"), "nr", "left_anti").select(*fresh.columns)
        accepted, beaten = first_wins(free, ["nr"], order, "repeated_nr")
        taken_nr = _refused(new_name.join(held.select("nr"), "nr", "left_semi"), "repeated_nr")
        taken_name = _refused(first.join(names, "name", "left_semi"), "repeated_name")
        for part in (bad, taken_name, taken_nr, beaten):
            refused = refused.unionByName(part)
        self.store.write(refused, f"{self.series}/quarantine_incident", number)
        self.store.write_parts(accepted.withColumn("load", F.lit(number)), f"{self.series}/incident", "load", number)
        stored = self._stored("incident", [str(number)], before=number + 1)
        self.store.append_missing(incident_log_of(stored), INCIDENT_LOG, "name")

    def _load_dated(self, number: int, name: str, fresh: DataFrame, parents: dict[str, DataFrame], arrived: DataFrame) -> None:
        feed, refused = DATED_FEEDS[name], self.quarantine(name, number)
        # Only rows without a parent meet the incidents that have arrived.
        orphan = F.array_contains("reasons", "orphan")
        found = refused.where(orphan).join(arrived.withColumn("_arrived", F.lit(True)), "incident_name", "left")
        again = F.col("_arrived").isNotNull()
        rows = fresh.unionByName(found.where(again).select(*fresh.columns))
        valid, bad = split_valid(*feed.rules(rows, parents), stage=True)

        month = F.trunc(feed.read[0], "month")
        valid = valid.drop(*feed.flags).withColumn("load", F.lit(number)).withColumn("month", month)
        # One value per calendar month.
        months = [r[0].isoformat() for r in valid.select("month").distinct().collect()]
        rivals = self._stored(name, months, before=number).unionByName(valid)
        order = feed.order(rivals.drop("load", "month"))
        # Rows are laid out for their table first and compete where they lie, so a load moves and writes them once.
        placed = self.store.by_part(rivals, "month", feed.together, rivals.count())
        w = Window.partitionBy("month", self.store.SPREAD, *feed.key).orderBy(*order)
        ranked = placed.withColumn("_beaten", F.row_number().over(w) > 1)
        version = self.store.write_parts(ranked, f"{self.series}/{name}", "month", number, aside="_beaten")
        beaten = _refused(self.store.read_aside(version, rivals.schema), "repeated_key")
        left = refused.where(~orphan)
        for part in (found.where(~again).drop("_arrived"), bad.drop(*feed.flags, *feed.read), beaten.drop(*feed.read, "load", "month")):
            left = left.unionByName(part)
        self.store.write(left.select(*refused.columns), f"{self.series}/quarantine_{name}", number)


def load_counts(loads: Loads, cut: str) -> DataFrame:
    """Per feed, the rows stored after loads 1 and 2, and which of them load 2 stored.

    ``new_rows`` were entered on or after ``cut`` (or at an unknown time), ``readmitted_rows``
    before it.
    """
    out = None
    for name in LOADED:
        first = loads.rows(name, after=1).select(F.lit(1).alias("first"), "load", "entered_at")
        both = first.unionByName(loads.rows(name, after=2).select(F.lit(0).alias("first"), "load", "entered_at"))
        late = (F.col("first") == 0) & (F.col("load") == 2)
        early = F.coalesce(F.col("entered_at") < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
        one = both.agg(
            F.count_if(F.col("first") == 1).alias("first_rows"),
            F.count_if(late & ~early).alias("new_rows"),
            F.count_if(late & early).alias("readmitted_rows"),
            F.count_if(F.col("first") == 0).alias("stored_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out
