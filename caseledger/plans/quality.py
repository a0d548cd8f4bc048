"""Integrity checks of the registry's feeds and the scorecard that sums them.

Each check reads the feeds as given and reports what breaks a rule: missing required
values, values too wide for their declared type, repeated keys, dangling references,
values outside their declared ranges, and the registry's written rules on names, codes
and dates.  All are plain aggregations and joins; references are counted per distinct
key before they meet their parent table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.dates import is_readable_date, lenient_date, written_order_pass
from caseledger.functions.numbers import SMALLINT, TINYINT
from caseledger.functions.text import code_name_ok, fold_case_rtrim, too_wide
from caseledger.operators.checks import (
    all_present,
    counted_by,
    flag_counts,
    matching_tuples,
    orphans,
    tuples_frame,
)
from caseledger.session import enough_tasks
from caseledger.sources.tables import OPERATION_KEY, REGISTRY_TABLES, RULES, Tables

# Banned (first_name, last_name) pairs used by the registry's name rule.
BANNED_NAME_PAIRS = (("Kung", "Korpvinge"), ("Fru", "Skuggmora"), ("Doktor", "Nattfjäril"))

LEADER_SALARY = (12000, 35000)
AGENT_SALARY = (12000, 25000)
LEADER_NR = (0, 99)
AGENT_NR = (1, 99)
BANNED_NR = 13
ORDINAL = (1, 15)
REPORT_TYPES = ("management", "field")


# --------------------------------------------------------------------------- types and nulls

def type_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, flag, condition) for every declared width, type and date text of a table."""
    rules = RULES[table]
    flags = []
    for col, width in rules.widths.items():
        flags.append((col, "too_wide", too_wide(col, width)))
    for col in rules.tinyint:
        flags.append((col, "out_of_type", ~F.col(col).between(*TINYINT)))
    for col in rules.smallint:
        flags.append((col, "out_of_type", ~F.col(col).between(*SMALLINT)))
    for col in rules.date_text:
        flags.append((col, "bad_date", ~is_readable_date(col)))
    return flags


def missing_rules(table: str) -> list[tuple[str, str, Column]]:
    return [(c, "missing", F.col(c).isNull()) for c in RULES[table].required]


def typed_load_flags_of(tables: Tables) -> DataFrame:
    parts = [flag_counts(tables.get(t), t, type_rules(t)) for t in REGISTRY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_rows") > 0)


def typed_load_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_load_flags_of(Tables(spark, source_dir))


def _duck_readable(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL)"
    )


def _typed_load_flags_sql() -> str:
    parts = []
    for table in REGISTRY_TABLES:
        r = RULES[table]
        for col, width in r.widths.items():
            parts.append(f"SELECT '{table}', '{col}', 'too_wide', count(*) FROM {table} WHERE length({col}) > {width}")
        for col in r.tinyint:
            parts.append(f"SELECT '{table}', '{col}', 'out_of_type', count(*) FROM {table} WHERE {col} NOT BETWEEN -128 AND 127")
        for col in r.smallint:
            parts.append(f"SELECT '{table}', '{col}', 'out_of_type', count(*) FROM {table} WHERE {col} NOT BETWEEN -32768 AND 32767")
        for col in r.date_text:
            parts.append(f"SELECT '{table}', '{col}', 'bad_date', count(*) FROM {table} WHERE {col} IS NOT NULL AND NOT {_duck_readable(col)}")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) AS t(table_name, column_name, flag, n_rows) WHERE n_rows > 0"


TYPED_LOAD_FLAGS_SQL = _typed_load_flags_sql()


def missing_values_of(tables: Tables) -> DataFrame:
    parts = [flag_counts(tables.get(t), t, missing_rules(t)) for t in REGISTRY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("n_rows").alias("n_missing"))


def missing_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_values_of(Tables(spark, source_dir))


MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM {t}"
    for t in REGISTRY_TABLES
    for c in RULES[t].required
)


# --------------------------------------------------------------------------- keys

def operation_key_repeats_of(finished: DataFrame) -> DataFrame:
    """Eight-column keys on two or more rows, with their rows and distinct rows.

    Rows are hash-partitioned once by the key; counting distinct rows and then rows per
    key both reuse that partitioning, so the plan has a single shuffle.
    """
    key = list(OPERATION_KEY)
    rows = finished.withColumn("start_d", lenient_date("start_date"))
    key_d = ["start_d" if c == "start_date" else c for c in key]
    rows = rows.where(all_present(key_d)).repartition(*key_d)
    # A distinct row is all raw columns (the start text included) within its key.
    row_cols = key_d + [c for c in finished.columns if c not in key_d]
    copies = rows.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy(*key_d).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *[F.col(c).alias("start_date") if c == "start_d" else F.col(c) for c in key_d], "n_rows", "n_distinct"
    )


def operation_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return operation_key_repeats_of(Tables(spark, source_dir).operation_finished)


_DUCK_START = (
    "CASE WHEN regexp_full_match(trim(start_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_strptime(trim(start_date, ' '), '%Y-%m-%d')::DATE END"
)

OPERATION_KEY_REPEATS_SQL = f"""
WITH r AS (SELECT *, {_DUCK_START} AS start_d FROM operation_finished),
k AS (
  SELECT * FROM r WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL
    AND incident_name IS NOT NULL AND equipment_name IS NOT NULL AND equipment_nr IS NOT NULL
    AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
), d AS (
  SELECT code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr,
         count(*) AS n
  FROM k GROUP BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr,
           start_date, end_date, success, leader_code, leader_nr, entered_at
)
SELECT code_name, op_type, start_d AS start_date, incident_name, equipment_name, equipment_nr,
       agent_code, agent_nr, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct
FROM d GROUP BY ALL HAVING sum(n) >= 2
"""


def incident_name_repeats_of(incident: DataFrame) -> DataFrame:
    out = incident.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("nr").alias("n_nr")
    )
    return out.where(F.col("n_rows") >= 2)


def incident_name_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_name_repeats_of(Tables(spark, source_dir).incident)


INCIDENT_NAME_REPEATS_SQL = """
SELECT name, count(*) AS n_rows, count(DISTINCT nr) AS n_nr FROM incident
WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""


def incident_nr_repeats_of(incident: DataFrame) -> DataFrame:
    out = incident.where(F.col("nr").isNotNull()).groupBy("nr").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("name").alias("n_names")
    )
    return out.where(F.col("n_rows") >= 2)


def incident_nr_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_nr_repeats_of(Tables(spark, source_dir).incident)


INCIDENT_NR_REPEATS_SQL = """
SELECT nr, count(*) AS n_rows, count(DISTINCT name) AS n_names FROM incident
WHERE nr IS NOT NULL GROUP BY nr HAVING count(*) >= 2
"""


def exact_duplicates(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Distinct rows that occur twice or more, with their number.

    Few rows have copies, so counting before they meet would only hold each task's share of the
    feed in memory.
    """
    placed = df.repartition(*enough_tasks(df.sparkSession, df.count()), *df.columns)
    out = placed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
    return out.where(F.col(name) >= 2)


def operation_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(Tables(spark, source_dir).operation_finished)


OPERATION_EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS n_copies FROM operation_finished GROUP BY ALL HAVING count(*) >= 2
"""


def collated_duplicates(incident: DataFrame) -> DataFrame:
    names = counted_by(incident.where(F.col("name").isNotNull()), ["name"], "n")
    out = names.groupBy(fold_case_rtrim("name").alias("folded")).agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").cast("bigint").alias("n_rows")
    )
    return out.where(F.col("n_variants") >= 2)


def collated_incident_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return collated_duplicates(Tables(spark, source_dir).incident)


COLLATED_INCIDENT_DUPLICATES_SQL = """
SELECT lower(rtrim(name, ' ')) AS folded, count(DISTINCT name) AS n_variants, count(*) AS n_rows
FROM incident WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""


# --------------------------------------------------------------------------- references

OPERATION_REFERENCES = (
    ("incident", "incident", ("incident_name",), ("name",)),
    ("equipment", "equipment", ("equipment_name", "equipment_nr"), ("name", "nr")),
    ("agent", "field_agent", ("agent_code", "agent_nr"), ("code", "nr")),
    ("leader", "leader", ("leader_code", "leader_nr"), ("code", "nr")),
)


def operation_orphans_of(tables: Tables) -> DataFrame:
    finished = tables.operation_finished
    parts = []
    for ref, parent, child_cols, parent_cols in OPERATION_REFERENCES:
        missing = orphans(finished, tables.get(parent), child_cols, parent_cols)
        parts.append(
            missing.agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("n_keys"),
            ).select(F.lit(ref).alias("reference"), "n_rows", "n_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def operation_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return operation_orphans_of(Tables(spark, source_dir))


OPERATION_ORPHANS_SQL = """
WITH f AS (SELECT * FROM operation_finished)
SELECT 'incident' AS reference, count(*) AS n_rows, count(DISTINCT incident_name) AS n_keys FROM f
  WHERE incident_name IS NOT NULL AND incident_name NOT IN (SELECT name FROM incident WHERE name IS NOT NULL)
UNION ALL
SELECT 'equipment', count(*), count(DISTINCT (equipment_name, equipment_nr)) FROM f
  WHERE equipment_name IS NOT NULL AND equipment_nr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM equipment e WHERE e.name = f.equipment_name AND e.nr = f.equipment_nr)
UNION ALL
SELECT 'agent', count(*), count(DISTINCT (agent_code, agent_nr)) FROM f
  WHERE agent_code IS NOT NULL AND agent_nr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM field_agent a WHERE a.code = f.agent_code AND a.nr = f.agent_nr)
UNION ALL
SELECT 'leader', count(*), count(DISTINCT (leader_code, leader_nr)) FROM f
  WHERE leader_code IS NOT NULL AND leader_nr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM leader l WHERE l.code = f.leader_code AND l.nr = f.leader_nr)
"""


def equipment_type_orphans_of(equipment: DataFrame, equipment_type: DataFrame) -> DataFrame:
    cols = ["name", "nr", "type_code", "ordinal"]
    refs = counted_by(equipment.where(all_present(["type_code", "ordinal"])), cols)
    types = equipment_type.select("type_code", "ordinal").distinct()
    return refs.join(types, ["type_code", "ordinal"], "left_anti").select(*cols, "n_rows")


def equipment_type_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return equipment_type_orphans_of(t.equipment, t.equipment_type)


EQUIPMENT_TYPE_ORPHANS_SQL = """
SELECT name, nr, type_code, ordinal, count(*) AS n_rows FROM equipment e
WHERE type_code IS NOT NULL AND ordinal IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM equipment_type t WHERE t.type_code = e.type_code AND t.ordinal = e.ordinal)
GROUP BY ALL
"""


def agent_equipment_orphans_of(agent_equipment: DataFrame, equipment: DataFrame, field_agent: DataFrame) -> DataFrame:
    cols = ["equipment_name", "equipment_nr", "agent_code", "agent_nr"]
    pairs = counted_by(agent_equipment, cols)
    eq = equipment.select(
        F.col("name").alias("equipment_name"), F.col("nr").alias("equipment_nr"), F.lit(True).alias("eq_found")
    ).distinct()
    ag = field_agent.select(
        F.col("code").alias("agent_code"), F.col("nr").alias("agent_nr"), F.lit(True).alias("ag_found")
    ).distinct()
    out = pairs.join(eq, ["equipment_name", "equipment_nr"], "left").join(ag, ["agent_code", "agent_nr"], "left")
    out = out.select(
        *cols,
        F.col("eq_found").isNull().alias("missing_equipment"),
        F.col("ag_found").isNull().alias("missing_agent"),
        "n_rows",
    )
    return out.where(F.col("missing_equipment") | F.col("missing_agent"))


def agent_equipment_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return agent_equipment_orphans_of(t.agent_equipment, t.equipment, t.field_agent)


AGENT_EQUIPMENT_ORPHANS_SQL = """
SELECT * FROM (
  SELECT equipment_name, equipment_nr, agent_code, agent_nr,
         NOT EXISTS (SELECT 1 FROM equipment e WHERE e.name = p.equipment_name AND e.nr = p.equipment_nr) AS missing_equipment,
         NOT EXISTS (SELECT 1 FROM field_agent a WHERE a.code = p.agent_code AND a.nr = p.agent_nr) AS missing_agent,
         count(*) AS n_rows
  FROM agent_equipment p GROUP BY ALL
) WHERE missing_equipment OR missing_agent
"""


def change_blockers(incident: DataFrame, finished: DataFrame, ongoing: DataFrame, report: DataFrame) -> DataFrame:
    names = incident.where(F.col("name").isNotNull()).select("name").distinct()

    def per_name(df: DataFrame, alias: str) -> DataFrame:
        return df.where(F.col("incident_name").isNotNull()).groupBy(F.col("incident_name").alias("name")).agg(
            F.count(F.lit(1)).alias(alias)
        )

    out = (
        names.join(per_name(finished, "n_finished"), "name", "left")
        .join(per_name(ongoing, "n_ongoing"), "name", "left")
        .join(per_name(report, "n_reports"), "name", "left")
    )
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "name",
        F.coalesce("n_finished", zero).alias("n_finished"),
        F.coalesce("n_ongoing", zero).alias("n_ongoing"),
        F.coalesce("n_reports", zero).alias("n_reports"),
    )
    return out.where((F.col("n_finished") > 0) | (F.col("n_ongoing") > 0) | (F.col("n_reports") > 0))


def incident_change_blockers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return change_blockers(t.incident, t.operation_finished, t.operation_ongoing, t.report)


INCIDENT_CHANGE_BLOCKERS_SQL = """
WITH n AS (SELECT DISTINCT name FROM incident WHERE name IS NOT NULL),
f AS (SELECT incident_name AS name, count(*) AS c FROM operation_finished GROUP BY 1),
o AS (SELECT incident_name AS name, count(*) AS c FROM operation_ongoing GROUP BY 1),
r AS (SELECT incident_name AS name, count(*) AS c FROM report GROUP BY 1)
SELECT n.name, coalesce(f.c, 0) AS n_finished, coalesce(o.c, 0) AS n_ongoing, coalesce(r.c, 0) AS n_reports
FROM n LEFT JOIN f USING (name) LEFT JOIN o USING (name) LEFT JOIN r USING (name)
WHERE coalesce(f.c, 0) + coalesce(o.c, 0) + coalesce(r.c, 0) > 0
"""


# --------------------------------------------------------------------------- value rules

def _roles(leader: DataFrame, agent: DataFrame, cols: Sequence[str]) -> DataFrame:
    return leader.select(F.lit("leader").alias("role"), *cols).unionByName(
        agent.select(F.lit("agent").alias("role"), *cols)
    )


def salary_violations(leader: DataFrame, field_agent: DataFrame) -> DataFrame:
    bad_l = leader.where(~F.col("salary").between(*LEADER_SALARY))
    bad_a = field_agent.where(~F.col("salary").between(*AGENT_SALARY))
    return counted_by(_roles(bad_l, bad_a, ["code", "nr", "salary"]), ["role", "code", "nr", "salary"])


def salary_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return salary_violations(t.leader, t.field_agent)


SALARY_RANGE_VIOLATIONS_SQL = """
SELECT 'leader' AS role, code, nr, salary, count(*) AS n_rows FROM leader
WHERE salary NOT BETWEEN 12000 AND 35000 GROUP BY ALL
UNION ALL
SELECT 'agent', code, nr, salary, count(*) FROM field_agent
WHERE salary NOT BETWEEN 12000 AND 25000 GROUP BY ALL
"""


def ordinal_violations(equipment_type: DataFrame) -> DataFrame:
    return counted_by(equipment_type.where(~F.col("ordinal").between(*ORDINAL)), ["type_code", "ordinal"])


def ordinal_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ordinal_violations(Tables(spark, source_dir).equipment_type)


ORDINAL_RANGE_VIOLATIONS_SQL = """
SELECT type_code, ordinal, count(*) AS n_rows FROM equipment_type
WHERE ordinal NOT BETWEEN 1 AND 15 GROUP BY ALL
"""


def bad_number(bounds: tuple[int, int]) -> Column:
    return ~F.col("nr").between(*bounds) | (F.col("nr") == BANNED_NR)


def number_violations(leader: DataFrame, field_agent: DataFrame) -> DataFrame:
    bad_l, bad_a = leader.where(bad_number(LEADER_NR)), field_agent.where(bad_number(AGENT_NR))
    return counted_by(_roles(bad_l, bad_a, ["code", "nr"]), ["role", "code", "nr"])


def number_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return number_violations(t.leader, t.field_agent)


NUMBER_RULE_VIOLATIONS_SQL = """
SELECT 'leader' AS role, code, nr, count(*) AS n_rows FROM leader
WHERE nr NOT BETWEEN 0 AND 99 OR nr = 13 GROUP BY ALL
UNION ALL
SELECT 'agent', code, nr, count(*) FROM field_agent
WHERE nr NOT BETWEEN 1 AND 99 OR nr = 13 GROUP BY ALL
"""


def negative_counters(leader: DataFrame) -> DataFrame:
    return counted_by(leader.where(F.col("successes") < 0), ["code", "nr", "successes"])


def negative_counter_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_counters(Tables(spark, source_dir).leader)


NEGATIVE_COUNTER_VIOLATIONS_SQL = """
SELECT code, nr, successes, count(*) AS n_rows FROM leader WHERE successes < 0 GROUP BY ALL
"""


def report_type_violations_of(report: DataFrame) -> DataFrame:
    return counted_by(report.where(~F.col("report_type").isin(*REPORT_TYPES)), ["report_type"])


def report_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_type_violations_of(Tables(spark, source_dir).report)


REPORT_TYPE_VIOLATIONS_SQL = """
SELECT report_type, count(*) AS n_rows FROM report
WHERE report_type NOT IN ('management', 'field') GROUP BY ALL
"""


def code_name_violations_of(finished: DataFrame, ongoing: DataFrame) -> DataFrame:
    def bad(df, name):
        return df.where(~code_name_ok("code_name")).select(F.lit(name).alias("table_name"), "code_name")

    both = bad(finished, "operation_finished").unionByName(bad(ongoing, "operation_ongoing"))
    return counted_by(both, ["table_name", "code_name"])


def code_name_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return code_name_violations_of(t.operation_finished, t.operation_ongoing)


CODE_NAME_VIOLATIONS_SQL = """
SELECT 'operation_finished' AS table_name, code_name, count(*) AS n_rows FROM operation_finished
WHERE NOT regexp_full_match(code_name, '[A-Z][0-9]{2}') GROUP BY ALL
UNION ALL
SELECT 'operation_ongoing', code_name, count(*) FROM operation_ongoing
WHERE NOT regexp_full_match(code_name, '[A-Z][0-9]{2}') GROUP BY ALL
"""


def date_order_verdicts_of(finished: DataFrame) -> DataFrame:
    d = finished.select(lenient_date("start_date").alias("s"), lenient_date("end_date").alias("e"))
    d = d.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    return d.groupBy(
        written_order_pass("s", "e").alias("written_pass"), (F.col("e") > F.col("s")).alias("true_pass")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def date_order_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_order_verdicts_of(Tables(spark, source_dir).operation_finished)


DATE_ORDER_VERDICTS_SQL = f"""
WITH d AS (
  SELECT {_DUCK_START} AS s, {_DUCK_START.replace('start_date', 'end_date')} AS e FROM operation_finished
)
SELECT ((day(e) > day(s) AND year(e) = year(s)) OR year(e) > year(s)) AS written_pass, e > s AS true_pass,
       count(*) AS n_rows
FROM d WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY ALL
"""


def denylisted(leader: DataFrame, field_agent: DataFrame, pairs: Sequence[tuple[str, str]] = BANNED_NAME_PAIRS) -> DataFrame:
    cols = ["code", "nr", "first_name", "last_name"]
    people = _roles(leader, field_agent, cols)
    banned = tuples_frame(leader.sparkSession, ["first_name", "last_name"], pairs)
    return counted_by(matching_tuples(people, ["first_name", "last_name"], banned), ["role", *cols])


def denylisted_names(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return denylisted(t.leader, t.field_agent)


DENYLISTED_NAMES_SQL = """
WITH banned(first_name, last_name) AS (VALUES ('Kung', 'Korpvinge'), ('Fru', 'Skuggmora'), ('Doktor', 'Nattfjäril')),
p AS (
  SELECT 'leader' AS role, code, nr, first_name, last_name FROM leader
  UNION ALL SELECT 'agent', code, nr, first_name, last_name FROM field_agent
)
SELECT role, code, nr, first_name, last_name, count(*) AS n_rows FROM p
WHERE (first_name, last_name) IN (SELECT (first_name, last_name) FROM banned) GROUP BY ALL
"""


# --------------------------------------------------------------------------- scorecard

REJECT_RULES = (
    "missing_required_values",
    "typed_load_flags",
    "operation_key_repeats",
    "incident_name_repeats",
    "incident_nr_repeats",
    "operation_orphans",
    "equipment_type_orphans",
    "agent_equipment_orphans",
)


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, condition) for every integrity rule that a row of a table can break on its own."""
    rules = [("missing_required_values", cond) for _, _, cond in missing_rules(table)]
    rules += [("typed_load_flags", cond) for _, _, cond in type_rules(table)]
    if table in ("leader", "field_agent"):
        salary, nr = (LEADER_SALARY, LEADER_NR) if table == "leader" else (AGENT_SALARY, AGENT_NR)
        rules += [("salary_range_violations", ~F.col("salary").between(*salary)), ("number_rule_violations", bad_number(nr))]
        rules += [
            ("denylisted_names", (F.col("first_name") == first) & (F.col("last_name") == last)) for first, last in BANNED_NAME_PAIRS
        ]
    if table == "leader":
        rules.append(("negative_counter_violations", F.col("successes") < 0))
    if table == "equipment_type":
        rules.append(("ordinal_range_violations", ~F.col("ordinal").between(*ORDINAL)))
    if table == "report":
        rules.append(("report_type_violations", ~F.col("report_type").isin(*REPORT_TYPES)))
    if table in ("operation_finished", "operation_ongoing"):
        rules.append(("code_name_violations", ~code_name_ok("code_name")))
    if table == "operation_finished":
        rules.append(("date_order_verdicts", ~written_order_pass(lenient_date("start_date"), lenient_date("end_date"))))
    return rules


def scorecard_of(tables: Tables) -> DataFrame:
    """Rows that break each rule.  Rules on single rows are counted in one pass over each table."""
    t = tables
    single = None
    for table in REGISTRY_TABLES:
        counts = flag_counts(t.get(table), table, [("", rule, cond) for rule, cond in row_rules(table)])
        single = counts if single is None else single.unionByName(counts)
    checks: list[tuple[str, DataFrame, str]] = [
        ("operation_key_repeats", operation_key_repeats_of(t.operation_finished), "n_rows"),
        ("incident_name_repeats", incident_name_repeats_of(t.incident), "n_rows"),
        ("incident_nr_repeats", incident_nr_repeats_of(t.incident), "n_rows"),
        ("operation_orphans", operation_orphans_of(t), "n_rows"),
        ("equipment_type_orphans", equipment_type_orphans_of(t.equipment, t.equipment_type), "n_rows"),
        ("agent_equipment_orphans", agent_equipment_orphans_of(t.agent_equipment, t.equipment, t.field_agent), "n_rows"),
        ("collated_incident_duplicates", collated_duplicates(t.incident), "n_rows"),
        ("operation_exact_duplicates", exact_duplicates(t.operation_finished), "n_copies"),
    ]
    out = single.groupBy(F.col("flag").alias("rule")).agg(F.sum("n_rows").alias("n_rows"))
    for rule, df, col in checks:
        out = out.unionByName(df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("n_rows")).withColumn("rule", F.lit(rule)))
    severity = F.when(F.col("rule").isin(*REJECT_RULES), "reject").otherwise("warn")
    return out.select("rule", severity.alias("severity"), "n_rows")


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard_of(Tables(spark, source_dir))
