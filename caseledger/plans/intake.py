"""Intake of each registry table: the rules that accept, quarantine or warn on rows.

Each ``*_batch`` function takes a raw feed (and the accepted parent tables it refers
to) and returns an ``IntakeResult``; nothing is written here.  ``registry.Registry``
runs them parents first and stores the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.dates import clamp_end_date, lenient_date, written_order_pass
from caseledger.functions.numbers import SMALLINT, TINYINT
from caseledger.functions.text import code_name_ok, too_wide
from caseledger.operators.intake import (
    IntakeResult,
    any_of,
    check_and_compete,
    collapse_copies,
    first_wins,
    flag_missing,
    split_valid,
    warnings_of,
)
from caseledger.plans.quality import (
    AGENT_NR,
    AGENT_SALARY,
    BANNED_NAME_PAIRS,
    BANNED_NR,
    LEADER_NR,
    LEADER_SALARY,
    ORDINAL,
    REPORT_TYPES,
)
from caseledger.sources.tables import OPERATION_IDENTITY, OPERATION_KEY

DEFAULT_SALARY = 13000
CLAMP_WEEKS = 5


def _c(name: str) -> Column:
    return F.col(name)


def _null(*cols: str) -> Column:
    return any_of(*[_c(c).isNull() for c in cols])


def _outside(col: str, bounds: tuple[int, int]) -> Column:
    return ~_c(col).between(*bounds)


def _wide(widths: dict[str, int]) -> Column:
    return any_of(*[too_wide(c, n) for c, n in widths.items()])


def _then_all(df: DataFrame, first: Sequence[Column], skip: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every remaining column ascending (NULLs last): a total order."""
    return list(first) + [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def _banned_name(pairs=BANNED_NAME_PAIRS) -> Column:
    return any_of(*[(_c("first_name") == a) & (_c("last_name") == b) for a, b in pairs])


def _nr_rule(bounds: tuple[int, int]) -> Column:
    return _c("nr").isNotNull() & (~_c("nr").between(*bounds) | (_c("nr") == BANNED_NR))


def _result(
    accepted: DataFrame, rejected_parts: Sequence[DataFrame], warnings: DataFrame
) -> IntakeResult:
    rejected = rejected_parts[0]
    for p in rejected_parts[1:]:
        rejected = rejected.unionByName(p)
    return IntakeResult(accepted, rejected, warnings)


# --------------------------------------------------------------------------- rosters

def equipment_type_batch(raw: DataFrame) -> IntakeResult:
    rules = [
        ("null_key", _null("type_code", "ordinal")),
        ("out_of_type", any_of(_outside("type_code", SMALLINT), _outside("ordinal", TINYINT))),
        ("too_wide", _wide({"type_name": 20})),
    ]
    valid, bad = split_valid(raw, rules, stage=True)
    accepted, repeated = collapse_copies(valid, ["type_code", "ordinal"])
    accepted = accepted.select(
        _c("type_code").cast("smallint").alias("type_code"), _c("ordinal").cast("tinyint").alias("ordinal"), "type_name"
    )
    warnings = warnings_of(accepted, ["type_code", "ordinal"], [("ordinal_range", _outside("ordinal", ORDINAL))])
    return _result(accepted, [bad, repeated], warnings)


def equipment_batch(raw: DataFrame, types: DataFrame) -> IntakeResult:
    flagged = flag_missing(raw, types.select("type_code", "ordinal"), ["type_code", "ordinal"], ["type_code", "ordinal"], "_orphan")
    rules = [
        ("null_key", _null("name", "nr")),
        ("too_wide", _wide({"name": 20, "description": 30})),
        ("out_of_type", any_of(_outside("nr", SMALLINT), _outside("type_code", SMALLINT), _outside("ordinal", TINYINT))),
        ("orphan_type", _c("_orphan")),
    ]
    valid, bad = split_valid(flagged, rules, stage=True)
    valid, bad = valid.drop("_orphan"), bad.drop("_orphan")
    accepted, repeated = collapse_copies(valid, ["name", "nr"])
    accepted = accepted.select(
        "name",
        _c("nr").cast("smallint").alias("nr"),
        "description",
        _c("type_code").cast("smallint").alias("type_code"),
        _c("ordinal").cast("tinyint").alias("ordinal"),
    )
    return _result(accepted, [bad, repeated], accepted.limit(0).select("name", "nr", F.lit("").alias("rule")))


def _person_batch(raw: DataFrame, widths: dict[str, int], extra_rules, salary_band, nr_band, out_cols) -> IntakeResult:
    filled = raw.withColumn("salary", F.coalesce(_c("salary"), F.lit(DEFAULT_SALARY)))
    rules = [("null_key", _null("code", "nr")), *extra_rules,
             ("too_wide", _wide(widths)), ("out_of_type", _outside("nr", TINYINT))]
    valid, bad = split_valid(filled, rules, stage=True)
    accepted, repeated = collapse_copies(valid, ["code", "nr"])
    accepted = accepted.select(*[_c(c).cast("tinyint").alias(c) if c == "nr" else _c(c) for c in out_cols])
    warnings = warnings_of(
        accepted,
        ["code", "nr"],
        [
            ("salary_range", _outside("salary", salary_band)),
            ("number_rule", _nr_rule(nr_band)),
            ("denylisted_name", _banned_name()),
        ],
    )
    return _result(accepted, [bad, repeated], warnings)


def leader_batch(raw: DataFrame) -> IntakeResult:
    return _person_batch(
        raw,
        {"code": 1, "first_name": 25, "last_name": 25},
        [],
        LEADER_SALARY,
        LEADER_NR,
        ["code", "nr", "salary", "first_name", "last_name", "successes", "operations", "success_share"],
    )


def field_agent_batch(raw: DataFrame) -> IntakeResult:
    return _person_batch(
        raw,
        {"code": 1, "first_name": 25, "last_name": 25, "competence": 30, "speciality": 30},
        [("null_required", _null("competence", "speciality"))],
        AGENT_SALARY,
        AGENT_NR,
        ["code", "nr", "salary", "first_name", "last_name", "competence", "speciality"],
    )


def agent_equipment_batch(raw: DataFrame, equipment: DataFrame, agents: DataFrame) -> IntakeResult:
    flagged = flag_missing(raw, equipment.select("name", "nr"), ["equipment_name", "equipment_nr"], ["name", "nr"], "_no_eq")
    flagged = flag_missing(flagged, agents.select("code", "nr"), ["agent_code", "agent_nr"], ["code", "nr"], "_no_ag")
    cols = ["equipment_name", "equipment_nr", "agent_code", "agent_nr"]
    rules = [
        ("null_key", _null(*cols)),
        ("out_of_type", any_of(_outside("equipment_nr", SMALLINT), _outside("agent_nr", TINYINT))),
        ("orphan_equipment", _c("_no_eq")),
        ("orphan_agent", _c("_no_ag")),
    ]
    valid, bad = split_valid(flagged, rules, stage=True)
    valid, bad = valid.drop("_no_eq", "_no_ag"), bad.drop("_no_eq", "_no_ag")
    accepted = valid.distinct().select(
        "equipment_name",
        _c("equipment_nr").cast("smallint").alias("equipment_nr"),
        "agent_code",
        _c("agent_nr").cast("tinyint").alias("agent_nr"),
    )
    return _result(accepted, [bad], accepted.limit(0).select(*cols, F.lit("").alias("rule")))


# --------------------------------------------------------------------------- incidents

INCIDENT_LOG_COLUMNS = ("user_name", "logged_at", "name", "nr", "place")


def incident_rules() -> list[tuple[str, Column]]:
    return [
        ("null_key", _null("name", "nr")),
        ("null_place", _c("place").isNull()),
        ("too_wide", _wide({"name": 30, "place": 30})),
    ]


def incident_order(df: DataFrame) -> list[Column]:
    """Earliest entry first, then the smaller number and place; the rest makes it total."""
    first = [_c("entered_at").asc_nulls_last(), _c("nr").asc(), _c("place").asc()]
    return _then_all(df, first, skip=("entered_at", "nr", "place"))


def incident_log_of(accepted_rows: DataFrame) -> DataFrame:
    return accepted_rows.select(
        _c("entered_by").alias("user_name"), _c("entered_at").alias("logged_at"), "name", "nr", "place"
    )


def incident_batch(raw: DataFrame) -> tuple[IntakeResult, DataFrame]:
    """Accepted incidents and, second, their audit rows (who entered each and when)."""
    order = incident_order(raw)
    by_name, bad = check_and_compete(raw, incident_rules(), ["name"], order, "repeated_name", n_rows=raw.count())
    by_nr, lost_nr = first_wins(by_name, ["nr"], order, "repeated_nr")
    accepted = by_nr.select("name", "nr", "place")
    log = incident_log_of(by_nr)
    empty = accepted.limit(0).select("name", F.lit("").alias("rule"))
    return _result(accepted, [bad, lost_nr], empty), log


# --------------------------------------------------------------------------- operations and reports

_OP_WIDTHS = {
    "code_name": 3, "op_type": 40, "incident_name": 30, "equipment_name": 20, "leader_code": 1, "agent_code": 1,
}
_OP_KEY_TYPED = [c if c != "start_date" else "start_d" for c in OPERATION_KEY]
_OP_IDENTITY = [c for c in _OP_KEY_TYPED if c in ("start_d", *OPERATION_IDENTITY)]


def repaired_operations(raw: DataFrame, weeks: int = CLAMP_WEEKS) -> DataFrame:
    """Raw operation rows with ``start_d``, ``end_given`` and the repaired ``end_d``."""
    d = raw.withColumn("start_d", lenient_date("start_date")).withColumn("end_given", lenient_date("end_date"))
    return d.withColumn("end_d", clamp_end_date("start_d", "end_given", weeks))


_OP_FLAGS = ("_no_inc", "_no_eq", "_no_ag", "_no_ld")
_OP_READ = ("start_d", "end_given", "end_d")


def _operation_rules(
    raw: DataFrame, parents: dict[str, DataFrame], has_success: bool
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Repaired rows flagged for missing parents, and the rules that operation intake puts to them."""
    d = repaired_operations(raw)
    d = flag_missing(d, parents["incident"].select("name"), ["incident_name"], ["name"], "_no_inc")
    d = flag_missing(d, parents["equipment"].select("name", "nr"), ["equipment_name", "equipment_nr"], ["name", "nr"], "_no_eq")
    d = flag_missing(d, parents["field_agent"].select("code", "nr"), ["agent_code", "agent_nr"], ["code", "nr"], "_no_ag")
    d = flag_missing(d, parents["leader"].select("code", "nr"), ["leader_code", "leader_nr"], ["code", "nr"], "_no_ld")
    tiny = ["leader_nr", "agent_nr"] + (["success"] if has_success else [])
    rules = [
        ("null_key", _null(*_OP_KEY_TYPED)),
        ("too_wide", _wide(_OP_WIDTHS)),
        ("out_of_type", any_of(*[_outside(c, TINYINT) for c in tiny], _outside("equipment_nr", SMALLINT))),
        ("orphan", any_of(_c("_no_inc"), _c("_no_eq"), _c("_no_ag"), _c("_no_ld"))),
    ]
    return d, rules


def operation_checks(
    raw: DataFrame, parents: dict[str, DataFrame], has_success: bool, stage: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Rules of operation intake but the repeated key: (valid rows, rejected rows with reasons)."""
    valid, bad = split_valid(*_operation_rules(raw, parents, has_success), stage)
    return valid.drop(*_OP_FLAGS), bad.drop(*_OP_FLAGS, *_OP_READ)


def typed_operations(df: DataFrame, has_success: bool) -> DataFrame:
    cols = [
        _c("code_name"), _c("op_type"), _c("start_d").alias("start_date"), _c("end_d").alias("end_date"),
        _c("incident_name"),
    ]
    if has_success:
        cols.append(_c("success").cast("tinyint").alias("success"))
    cols += [
        _c("leader_code"), _c("leader_nr").cast("tinyint").alias("leader_nr"),
        _c("equipment_name"), _c("equipment_nr").cast("smallint").alias("equipment_nr"),
        _c("agent_code"), _c("agent_nr").cast("tinyint").alias("agent_nr"),
    ]
    return df.select(*cols)


def operation_order(valid: DataFrame, finished: bool) -> list[Column]:
    """Earliest entry wins; finished rows then prefer the smaller success (NULL last),
    ongoing rows the earlier repaired end and the smaller leader key."""
    if finished:
        first = [_c("entered_at").asc_nulls_last(), _c("success").asc_nulls_last()]
        skip = ("entered_at", "success")
    else:
        first = [
            _c("entered_at").asc_nulls_last(), _c("end_d").asc_nulls_last(),
            _c("leader_code").asc_nulls_last(), _c("leader_nr").asc_nulls_last(),
        ]
        skip = ("entered_at", "end_d", "leader_code", "leader_nr")
    return _then_all(valid, first, skip=skip)


OPERATION_KEY_TYPED = tuple(_OP_KEY_TYPED)


def operation_batch(raw: DataFrame, parents: dict[str, DataFrame], finished: bool = True) -> IntakeResult:
    rows, rules = _operation_rules(raw, parents, finished)
    order = operation_order(rows.drop(*_OP_FLAGS), finished)
    winners, rejected = check_and_compete(rows, rules, _OP_KEY_TYPED, order, "repeated_key", _OP_FLAGS, _OP_IDENTITY, raw.count())
    rejected = rejected.drop(*_OP_READ)
    accepted = typed_operations(winners, finished)
    warn_rules = [
        ("code_name_pattern", ~code_name_ok("code_name")),
        ("date_order", _c("end_date").isNotNull() & ~written_order_pass("start_date", "end_date")),
    ]
    warnings = warnings_of(accepted, list(OPERATION_KEY), warn_rules)
    return IntakeResult(accepted, rejected, warnings)


_REPORT_FLAGS = ("_no_inc", "_no_ag", "_no_ld")


def _report_rules(raw: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Rows with their read date, flagged for missing parents, and the rules that report intake puts to them."""
    d = raw.withColumn("date_d", lenient_date("report_date"))
    d = flag_missing(d, parents["incident"].select("name"), ["incident_name"], ["name"], "_no_inc")
    d = flag_missing(d, parents["field_agent"].select("code", "nr"), ["agent_code", "agent_nr"], ["code", "nr"], "_no_ag")
    d = flag_missing(d, parents["leader"].select("code", "nr"), ["leader_code", "leader_nr"], ["code", "nr"], "_no_ld")
    rules = [
        ("null_key", _null("date_d", "title")),
        ("too_wide", _wide({"title": 30, "incident_name": 30, "comment": 25, "agent_code": 1, "leader_code": 1})),
        ("out_of_type", any_of(_outside("agent_nr", TINYINT), _outside("leader_nr", TINYINT))),
        ("orphan", any_of(_c("_no_inc"), _c("_no_ag"), _c("_no_ld"))),
    ]
    return d, rules


def report_order(valid: DataFrame) -> list[Column]:
    """Earliest entry wins, then the smaller line count and other values (NULL last); how the date is written counts last."""
    first = [_c("entered_at").asc_nulls_last(), _c("n_lines").asc_nulls_last()]
    return [*_then_all(valid, first, skip=("entered_at", "n_lines", "report_date")), _c("report_date").asc_nulls_last()]


def typed_reports(df: DataFrame) -> DataFrame:
    return df.select(
        _c("date_d").alias("report_date"), "title", "n_lines", "comment",
        "agent_code", _c("agent_nr").cast("tinyint").alias("agent_nr"),
        "leader_code", _c("leader_nr").cast("tinyint").alias("leader_nr"),
        "incident_name", "report_type", "body",
    )


def report_batch(raw: DataFrame, parents: dict[str, DataFrame]) -> IntakeResult:
    rows, rules = _report_rules(raw, parents)
    order = report_order(rows.drop(*_REPORT_FLAGS))
    winners, rejected = check_and_compete(rows, rules, ["date_d", "title"], order, "repeated_key", _REPORT_FLAGS, n_rows=raw.count())
    accepted = typed_reports(winners)
    warnings = warnings_of(
        accepted,
        ["report_date", "title"],
        [("report_type", ~_c("report_type").isin(*REPORT_TYPES)), ("negative_count", _c("n_lines") < 0)],
    )
    return IntakeResult(accepted, rejected.drop("date_d"), warnings)


@dataclass(frozen=True)
class DatedFeed:
    """How intake treats a feed whose rows refer to incidents and whose key holds a date."""

    rules: Callable[[DataFrame, dict[str, DataFrame]], tuple[DataFrame, list[tuple[str, Column]]]]
    flags: Sequence[str]  # columns that only the rules need
    read: Sequence[str]  # dates as read
    key: Sequence[str]
    together: Sequence[str]  # columns of the key whose rows stay side by side
    order: Callable[[DataFrame], list[Column]]
    typed: Callable[[DataFrame], DataFrame]


def _operations(finished: bool) -> DatedFeed:
    return DatedFeed(
        lambda raw, parents: _operation_rules(raw, parents, finished), _OP_FLAGS, _OP_READ, _OP_KEY_TYPED, _OP_IDENTITY,
        lambda rows: operation_order(rows, finished), lambda rows: typed_operations(rows, finished),
    )


DATED_FEEDS = {
    "operation_finished": _operations(True),
    "operation_ongoing": _operations(False),
    "report": DatedFeed(
        _report_rules, _REPORT_FLAGS, ("date_d",), ("date_d", "title"), ("date_d", "title"), report_order, typed_reports
    ),
}


# --------------------------------------------------------------------------- DuckDB statements
# The same intake rules written as one chain of DuckDB common table expressions, so each
# accepted table can be checked against a second implementation.

def _duck_date(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"


def _fits(widths: dict[str, int]) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in widths.items())


def _in(col: str, lo: int, hi: int) -> str:
    return f"coalesce({col} BETWEEN {lo} AND {hi}, true)"


_OP_FITS = _fits(_OP_WIDTHS)

ACCEPTED_TABLES_SQL = f"""
WITH et_rows AS (
  SELECT type_code, ordinal, type_name FROM equipment_type
  WHERE type_code IS NOT NULL AND ordinal IS NOT NULL AND {_in('type_code', -32768, 32767)}
    AND {_in('ordinal', -128, 127)} AND {_fits({'type_name': 20})}
), et_valid AS (SELECT DISTINCT * FROM et_rows), et_ok AS (SELECT * FROM et_valid QUALIFY count(*) OVER (PARTITION BY type_code, ordinal) = 1),
eq_rows AS (
  SELECT e.* FROM equipment e
  WHERE name IS NOT NULL AND nr IS NOT NULL AND {_fits({'name': 20, 'description': 30})}
    AND {_in('nr', -32768, 32767)} AND {_in('type_code', -32768, 32767)} AND {_in('ordinal', -128, 127)}
    AND (type_code IS NULL OR ordinal IS NULL
         OR EXISTS (SELECT 1 FROM et_ok t WHERE t.type_code = e.type_code AND t.ordinal = e.ordinal))
), eq_valid AS (SELECT DISTINCT * FROM eq_rows), eq_ok AS (SELECT * FROM eq_valid QUALIFY count(*) OVER (PARTITION BY name, nr) = 1),
ld_rows AS (
  SELECT code, nr, coalesce(salary, 13000) AS salary, first_name, last_name, successes, operations,
         success_share
  FROM leader
  WHERE code IS NOT NULL AND nr IS NOT NULL AND {_fits({'code': 1, 'first_name': 25, 'last_name': 25})}
    AND {_in('nr', -128, 127)}
), ld_valid AS (SELECT DISTINCT * FROM ld_rows), ld_ok AS (SELECT * FROM ld_valid QUALIFY count(*) OVER (PARTITION BY code, nr) = 1),
fa_rows AS (
  SELECT code, nr, coalesce(salary, 13000) AS salary, first_name, last_name, competence, speciality
  FROM field_agent
  WHERE code IS NOT NULL AND nr IS NOT NULL AND competence IS NOT NULL AND speciality IS NOT NULL
    AND {_fits({'code': 1, 'first_name': 25, 'last_name': 25, 'competence': 30, 'speciality': 30})}
    AND {_in('nr', -128, 127)}
), fa_valid AS (SELECT DISTINCT * FROM fa_rows), fa_ok AS (SELECT * FROM fa_valid QUALIFY count(*) OVER (PARTITION BY code, nr) = 1),
ae_rows AS (
  SELECT equipment_name, equipment_nr, agent_code, agent_nr FROM agent_equipment a
  WHERE equipment_name IS NOT NULL AND equipment_nr IS NOT NULL AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
    AND {_in('equipment_nr', -32768, 32767)} AND {_in('agent_nr', -128, 127)}
    AND EXISTS (SELECT 1 FROM eq_ok e WHERE e.name = a.equipment_name AND e.nr = a.equipment_nr)
    AND EXISTS (SELECT 1 FROM fa_ok f WHERE f.code = a.agent_code AND f.nr = a.agent_nr)
), ae_ok AS (SELECT DISTINCT * FROM ae_rows),
inc_valid AS (
  SELECT * FROM incident
  WHERE name IS NOT NULL AND nr IS NOT NULL AND place IS NOT NULL AND {_fits({'name': 30, 'place': 30})}
), inc_name AS (
  SELECT * FROM inc_valid
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY entered_at, nr, place, entered_by NULLS LAST) = 1
), inc_ok AS (
  SELECT * FROM inc_name
  QUALIFY row_number() OVER (PARTITION BY nr ORDER BY entered_at, nr, place, name, entered_by NULLS LAST) = 1
),
opf AS (
  SELECT *, {_duck_date('start_date')} AS start_d, {_duck_date('end_date')} AS end_given FROM operation_finished
), opf_r AS (
  SELECT *, CASE WHEN end_given IS NOT NULL
                  AND CAST(strftime(end_given, '%U') AS INT) - CAST(strftime(start_d, '%U') AS INT) > 5
                 THEN start_d + 35 ELSE end_given END AS end_d
  FROM opf
), opf_valid AS (
  SELECT * FROM opf_r o
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
    AND equipment_name IS NOT NULL AND equipment_nr IS NOT NULL AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
    AND {_OP_FITS}
    AND {_in('leader_nr', -128, 127)} AND {_in('agent_nr', -128, 127)} AND {_in('success', -128, 127)}
    AND {_in('equipment_nr', -32768, 32767)}
    AND EXISTS (SELECT 1 FROM inc_ok i WHERE i.name = o.incident_name)
    AND EXISTS (SELECT 1 FROM eq_ok e WHERE e.name = o.equipment_name AND e.nr = o.equipment_nr)
    AND EXISTS (SELECT 1 FROM fa_ok f WHERE f.code = o.agent_code AND f.nr = o.agent_nr)
    AND (leader_code IS NULL OR leader_nr IS NULL
         OR EXISTS (SELECT 1 FROM ld_ok l WHERE l.code = o.leader_code AND l.nr = o.leader_nr))
), opf_ok AS (
  SELECT * FROM opf_valid
  QUALIFY row_number() OVER (
    PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr
    ORDER BY entered_at, success NULLS LAST, start_date NULLS LAST, end_date NULLS LAST,
             leader_code NULLS LAST, leader_nr NULLS LAST) = 1
),
opo AS (
  SELECT *, {_duck_date('start_date')} AS start_d, {_duck_date('end_date')} AS end_given FROM operation_ongoing
), opo_r AS (
  SELECT *, CASE WHEN end_given IS NOT NULL
                  AND CAST(strftime(end_given, '%U') AS INT) - CAST(strftime(start_d, '%U') AS INT) > 5
                 THEN start_d + 35 ELSE end_given END AS end_d
  FROM opo
), opo_valid AS (
  SELECT * FROM opo_r o
  WHERE code_name IS NOT NULL AND op_type IS NOT NULL AND start_d IS NOT NULL AND incident_name IS NOT NULL
    AND equipment_name IS NOT NULL AND equipment_nr IS NOT NULL AND agent_code IS NOT NULL AND agent_nr IS NOT NULL
    AND {_OP_FITS}
    AND {_in('leader_nr', -128, 127)} AND {_in('agent_nr', -128, 127)} AND {_in('equipment_nr', -32768, 32767)}
    AND EXISTS (SELECT 1 FROM inc_ok i WHERE i.name = o.incident_name)
    AND EXISTS (SELECT 1 FROM eq_ok e WHERE e.name = o.equipment_name AND e.nr = o.equipment_nr)
    AND EXISTS (SELECT 1 FROM fa_ok f WHERE f.code = o.agent_code AND f.nr = o.agent_nr)
    AND (leader_code IS NULL OR leader_nr IS NULL
         OR EXISTS (SELECT 1 FROM ld_ok l WHERE l.code = o.leader_code AND l.nr = o.leader_nr))
), opo_ok AS (
  SELECT * FROM opo_valid
  QUALIFY row_number() OVER (
    PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr
    ORDER BY entered_at, end_d NULLS LAST, leader_code NULLS LAST, leader_nr NULLS LAST,
             start_date NULLS LAST, end_date NULLS LAST) = 1
),
rp AS (SELECT *, {_duck_date('report_date')} AS date_d FROM report),
rp_valid AS (
  SELECT * FROM rp r
  WHERE date_d IS NOT NULL AND title IS NOT NULL
    AND {_fits({'title': 30, 'incident_name': 30, 'comment': 25, 'agent_code': 1, 'leader_code': 1})}
    AND {_in('agent_nr', -128, 127)} AND {_in('leader_nr', -128, 127)}
    AND (incident_name IS NULL OR EXISTS (SELECT 1 FROM inc_ok i WHERE i.name = r.incident_name))
    AND (agent_code IS NULL OR agent_nr IS NULL
         OR EXISTS (SELECT 1 FROM fa_ok f WHERE f.code = r.agent_code AND f.nr = r.agent_nr))
    AND (leader_code IS NULL OR leader_nr IS NULL
         OR EXISTS (SELECT 1 FROM ld_ok l WHERE l.code = r.leader_code AND l.nr = r.leader_nr))
), rp_ok AS (
  SELECT * FROM rp_valid
  QUALIFY row_number() OVER (
    PARTITION BY date_d, title
    ORDER BY entered_at, n_lines NULLS LAST, comment NULLS LAST, agent_code NULLS LAST,
             agent_nr NULLS LAST, leader_code NULLS LAST, leader_nr NULLS LAST, incident_name NULLS LAST,
             report_type NULLS LAST, body NULLS LAST, report_date NULLS LAST) = 1
)
"""

EQUIPMENT_TYPE_INTAKE_SQL = ACCEPTED_TABLES_SQL + "SELECT type_code, ordinal, type_name FROM et_ok"
EQUIPMENT_INTAKE_SQL = ACCEPTED_TABLES_SQL + "SELECT name, nr, description, type_code, ordinal FROM eq_ok"
LEADER_INTAKE_SQL = ACCEPTED_TABLES_SQL + (
    "SELECT code, nr, salary, first_name, last_name, successes, operations, success_share FROM ld_ok"
)
FIELD_AGENT_INTAKE_SQL = ACCEPTED_TABLES_SQL + (
    "SELECT code, nr, salary, first_name, last_name, competence, speciality FROM fa_ok"
)
AGENT_EQUIPMENT_INTAKE_SQL = ACCEPTED_TABLES_SQL + (
    "SELECT equipment_name, equipment_nr, agent_code, agent_nr FROM ae_ok"
)
INCIDENT_INTAKE_SQL = ACCEPTED_TABLES_SQL + "SELECT name, nr, place FROM inc_ok"
INCIDENT_AUDIT_LOG_SQL = ACCEPTED_TABLES_SQL + (
    "SELECT entered_by AS user_name, entered_at AS logged_at, name, nr, place FROM inc_ok"
)
OPERATION_FINISHED_INTAKE_SQL = ACCEPTED_TABLES_SQL + """
SELECT code_name, op_type, start_d AS start_date, end_d AS end_date, incident_name, success, leader_code, leader_nr,
       equipment_name, equipment_nr, agent_code, agent_nr
FROM opf_ok
"""
OPERATION_ONGOING_INTAKE_SQL = ACCEPTED_TABLES_SQL + """
SELECT code_name, op_type, start_d AS start_date, end_d AS end_date, incident_name, leader_code, leader_nr,
       equipment_name, equipment_nr, agent_code, agent_nr
FROM opo_ok
"""
REPORT_INTAKE_SQL = ACCEPTED_TABLES_SQL + """
SELECT date_d AS report_date, title, n_lines, comment, agent_code, agent_nr, leader_code, leader_nr, incident_name,
       report_type, body
FROM rp_ok
"""

SALARY_RAISE_SQL = ACCEPTED_TABLES_SQL + """
SELECT code, nr, salary AS salary_before,
       CAST(CASE WHEN salary < 60000 AND salary >= 0 THEN (salary * 110 + 50) // 100
                 WHEN salary < 60000 THEN -((-salary * 110 + 50) // 100)
                 ELSE salary END AS INTEGER) AS salary
FROM fa_ok
"""

_ACCEPTED_OPS_SQL = """
, ops AS (
  SELECT code_name, op_type, start_d, incident_name, coalesce(min(success) = 1, false) AS ok
  FROM opf_ok GROUP BY ALL
), lead_ops AS (
  SELECT DISTINCT f.leader_code, f.leader_nr, o.code_name, o.op_type, o.start_d, o.incident_name, o.ok
  FROM opf_ok f JOIN ops o USING (code_name, op_type, start_d, incident_name)
  WHERE f.leader_code IS NOT NULL AND f.leader_nr IS NOT NULL
), lead_stats AS (
  SELECT leader_code, leader_nr, count(*) AS n, count(*) FILTER (WHERE ok) AS s FROM lead_ops GROUP BY ALL
)
"""

LEADER_STATS_REFRESH_SQL = ACCEPTED_TABLES_SQL + _ACCEPTED_OPS_SQL + """
SELECT l.code, l.nr, l.salary, l.first_name, l.last_name,
       CAST(coalesce(t.s, 0) AS INTEGER) AS successes, CAST(coalesce(t.n, 0) AS INTEGER) AS operations,
       CASE WHEN coalesce(t.n, 0) > 0 THEN CAST(((200 * t.s + t.n) // (2 * t.n)) / 100 AS DECIMAL(3,2)) END
         AS success_share
FROM ld_ok l LEFT JOIN lead_stats t ON t.leader_code = l.code AND t.leader_nr = l.nr
"""

OPERATION_STATE_MERGE_SQL = ACCEPTED_TABLES_SQL + """
, fin AS (
  SELECT code_name, op_type, start_d AS start_date, incident_name, 'finished' AS state, max(end_d) AS end_date,
         count(*) AS n_rows, count(DISTINCT (agent_code, agent_nr)) AS n_agents, min(success) AS success
  FROM opf_ok GROUP BY 1, 2, 3, 4
), ong AS (
  SELECT code_name, op_type, start_d AS start_date, incident_name, 'ongoing' AS state, max(end_d) AS end_date,
         count(*) AS n_rows, count(DISTINCT (agent_code, agent_nr)) AS n_agents, NULL::INTEGER AS success
  FROM opo_ok o
  WHERE NOT EXISTS (SELECT 1 FROM opf_ok f WHERE f.code_name = o.code_name AND f.op_type = o.op_type
                    AND f.start_d = o.start_d AND f.incident_name = o.incident_name)
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM fin UNION ALL SELECT * FROM ong
"""

OPERATION_CORRECTION_UPSERT_SQL = ACCEPTED_TABLES_SQL + """
, cv AS (
  SELECT DISTINCT code_name, op_type, start_date, end_date, incident_name, success, leader_code, leader_nr,
         equipment_name, equipment_nr, agent_code, agent_nr, entered_at, start_d, end_d
  FROM opf_valid
), ranked AS (
  SELECT *, count(*) OVER k AS n_versions,
         row_number() OVER (k ORDER BY entered_at DESC, (success IS NOT NULL) DESC, success DESC,
                            end_d DESC NULLS LAST, leader_code DESC NULLS LAST, leader_nr DESC NULLS LAST) AS r
  FROM cv
  WINDOW k AS (PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code,
               agent_nr)
)
SELECT code_name, op_type, start_d AS start_date, incident_name, equipment_name, equipment_nr, agent_code, agent_nr,
       end_d AS end_date, success, leader_code, leader_nr, entered_at, n_versions
FROM ranked WHERE r = 1
"""

OPERATIONS_BY_END_LAYOUT_SQL = OPERATION_FINISHED_INTAKE_SQL
INCIDENT_BY_NR_LAYOUT_SQL = INCIDENT_INTAKE_SQL
AGENT_INFO_LAYOUT_SQL = ACCEPTED_TABLES_SQL + "SELECT code, nr, speciality, competence FROM fa_ok"

ROLE_EXTRACT_LEADER_SQL = ACCEPTED_TABLES_SQL + """
SELECT 'leader' AS role, 'field_agent' AS object_name, (SELECT count(*) FROM fa_ok) AS n_rows
UNION ALL SELECT 'leader', 'operation_ongoing', (SELECT count(*) FROM opo_ok)
UNION ALL SELECT 'leader', 'operation_finished', (SELECT count(*) FROM opf_ok)
UNION ALL SELECT 'leader', 'incident', (SELECT count(*) FROM inc_ok)
UNION ALL SELECT 'leader', 'report', (SELECT count(*) FROM rp_ok)
UNION ALL SELECT 'leader', 'equipment', (SELECT count(*) FROM eq_ok)
UNION ALL SELECT 'leader', 'equipment_type', (SELECT count(*) FROM et_ok)
UNION ALL SELECT 'leader', 'agent_equipment', (SELECT count(*) FROM ae_ok)
UNION ALL SELECT 'leader', 'leader_stats_view', (SELECT count(*) FROM ld_ok)
"""

ROLE_EXTRACT_AGENT_SQL = ACCEPTED_TABLES_SQL + """
SELECT 'agent' AS role, 'leader_names_view' AS object_name, (SELECT count(*) FROM ld_ok) AS n_rows
UNION ALL SELECT 'agent', 'operation_history_view', (SELECT count(*) FROM opf_ok)
UNION ALL SELECT 'agent', 'incident_history_join',
  (SELECT count(*) FROM inc_ok i JOIN opf_ok f ON f.incident_name = i.name)
UNION ALL SELECT 'agent', 'report', (SELECT count(*) FROM rp_ok)
"""

FULL_REBUILD_SQL = ACCEPTED_TABLES_SQL + """
SELECT 'equipment_type' AS table_name, (SELECT count(*) FROM et_ok) AS accepted_rows,
       (SELECT count(*) FROM equipment_type) - (SELECT count(*) FROM et_rows)
         + (SELECT count(*) FROM et_valid) - (SELECT count(*) FROM et_ok) AS rejected_rows
UNION ALL SELECT 'equipment', (SELECT count(*) FROM eq_ok),
       (SELECT count(*) FROM equipment) - (SELECT count(*) FROM eq_rows)
         + (SELECT count(*) FROM eq_valid) - (SELECT count(*) FROM eq_ok)
UNION ALL SELECT 'leader', (SELECT count(*) FROM ld_ok),
       (SELECT count(*) FROM leader) - (SELECT count(*) FROM ld_rows)
         + (SELECT count(*) FROM ld_valid) - (SELECT count(*) FROM ld_ok)
UNION ALL SELECT 'field_agent', (SELECT count(*) FROM fa_ok),
       (SELECT count(*) FROM field_agent) - (SELECT count(*) FROM fa_rows)
         + (SELECT count(*) FROM fa_valid) - (SELECT count(*) FROM fa_ok)
UNION ALL SELECT 'agent_equipment', (SELECT count(*) FROM ae_ok),
       (SELECT count(*) FROM agent_equipment) - (SELECT count(*) FROM ae_rows)
UNION ALL SELECT 'incident', (SELECT count(*) FROM inc_ok), (SELECT count(*) FROM incident) - (SELECT count(*) FROM inc_ok)
UNION ALL SELECT 'operation_finished', (SELECT count(*) FROM opf_ok),
       (SELECT count(*) FROM operation_finished) - (SELECT count(*) FROM opf_ok)
UNION ALL SELECT 'operation_ongoing', (SELECT count(*) FROM opo_ok),
       (SELECT count(*) FROM operation_ongoing) - (SELECT count(*) FROM opo_ok)
UNION ALL SELECT 'report', (SELECT count(*) FROM rp_ok), (SELECT count(*) FROM report) - (SELECT count(*) FROM rp_ok)
"""

OPERATION_VERSION_HISTORY_SQL = ACCEPTED_TABLES_SQL + """
, entered AS (
  SELECT * FROM opf_valid QUALIFY row_number() OVER (
    PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr, entered_at
    ORDER BY success DESC NULLS LAST, end_d DESC NULLS LAST, leader_code DESC NULLS LAST, leader_nr DESC NULLS LAST) = 1
), opening AS (
  SELECT * FROM entered
  WINDOW k AS (PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr
               ORDER BY entered_at)
  QUALIFY row_number() OVER k = 1 OR end_d IS DISTINCT FROM lag(end_d) OVER k OR success IS DISTINCT FROM lag(success) OVER k
    OR leader_code IS DISTINCT FROM lag(leader_code) OVER k OR leader_nr IS DISTINCT FROM lag(leader_nr) OVER k
)
SELECT code_name, op_type, start_d AS start_date, incident_name, equipment_name, equipment_nr, agent_code, agent_nr,
       row_number() OVER k AS version_nr, end_d AS end_date, success, leader_code, leader_nr,
       entered_at AS valid_from, lead(entered_at) OVER k AS valid_to
FROM opening
WINDOW k AS (PARTITION BY code_name, op_type, start_d, incident_name, equipment_name, equipment_nr, agent_code, agent_nr
             ORDER BY entered_at)
"""

_NAMES_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, incident_name FROM {t}" for t in ("operation_finished", "operation_ongoing", "report", "observation")
)
INCIDENT_REFERENCE_REPAIR_SQL = ACCEPTED_TABLES_SQL + f"""
, used AS (
  {_NAMES_SQL}
), alike AS (SELECT lower(rtrim(name, ' ')) AS folded, min(name) AS accepted_name FROM inc_ok GROUP BY 1 HAVING count(*) = 1)
SELECT table_name, incident_name, accepted_name, count(*) AS n_rows
FROM used JOIN alike ON folded = lower(rtrim(incident_name, ' '))
WHERE incident_name NOT IN (SELECT name FROM inc_ok)
GROUP BY ALL
"""
