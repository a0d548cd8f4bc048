"""Edge cases of the registry's row rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseledger.functions.dates import clamp_end_date, lenient_date, sunday_week, written_order_pass
from caseledger.functions.numbers import percent_label, scale_to_int, share_two_places
from caseledger.functions.text import code_name_ok, collated, count_lines, fold_case_rtrim
from caseledger.plans import intake as rules
from caseledger.plans import quality, stats
from caseledger.sources.tables import RAW_SCHEMAS

D = dt.date


def test_lenient_dates(spark):
    texts = ["2014-01-2", " 2017-03-04 ", "2017-02-30", "2017-13-01", "2017-00-10", "2017/06/15",
             "unknown", "", None, "2017-01-01\n", "2017-01-01 10:00", "17-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [D(2014, 1, 2), D(2017, 3, 4)] + [None] * 10


def test_sunday_week_numbers(spark):
    days = [D(2017, 1, 1), D(2017, 1, 7), D(2017, 2, 11), D(2016, 1, 1), D(2016, 12, 31), D(2012, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week("d")).collect()]
    want = [int(d.strftime("%U")) for d in days]
    assert got == want


CLAMP_CASES = [
    (D(2017, 1, 1), D(2017, 2, 11), D(2017, 2, 11), True),
    (D(2017, 1, 7), D(2017, 2, 12), D(2017, 2, 11), True),
    (D(2016, 12, 1), D(2017, 6, 1), D(2017, 6, 1), True),
    (D(2017, 1, 1), D(2016, 6, 1), D(2017, 2, 5), True),
    (D(2017, 1, 28), D(2017, 6, 30), D(2017, 3, 4), False),
    (D(2017, 1, 20), D(2017, 2, 5), D(2017, 2, 5), False),
    (D(2017, 3, 1), D(2017, 1, 15), D(2017, 1, 15), True),
    (D(2017, 1, 1), None, None, True),
]


@pytest.mark.parametrize("start,end,repaired,written_ok", CLAMP_CASES)
def test_clamp_then_written_rule(spark, start, end, repaired, written_ok):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    r = df.select(clamp_end_date("s", "e").alias("x")).select(
        "x", F.coalesce(written_order_pass(F.lit(start), F.col("x")), F.lit(True)).alias("ok")
    ).first()
    assert r.x == repaired
    assert r.ok == written_ok


def test_percent_labels_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(57, 200), (1, 8), (1, 2), (0, 0), (2, 3)], "s bigint, n bigint")
    got = [r[0] for r in df.select(percent_label("s", "n")).collect()]
    assert got == ["29 %", "13 %", "50 %", None, "67 %"]


def test_share_two_places(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (0, 0), (1, 8)], "s bigint, n bigint")
    got = [r[0] for r in df.select(share_two_places("s", "n")).collect()]
    assert got == [Decimal("0.50"), Decimal("0.67"), None, Decimal("0.13")]


def test_scale_to_int(spark):
    df = spark.createDataFrame([(12005,), (13205,), (0,), (None,)], "v int")
    got = [r[0] for r in df.select(scale_to_int("v", 10)).collect()]
    assert got == [13206, 14526, 0, None]


def test_code_names(spark):
    df = spark.createDataFrame([("A12",), ("ABC",), ("a12",), ("A1",), ("A12 ",), ("A12\n",), (None,)], "c string")
    got = [r[0] for r in df.select(code_name_ok("c")).collect()]
    assert got == [True, False, False, False, False, False, None]


def test_line_counts(spark):
    df = spark.createDataFrame([("a\nb",), ("a\r\nb\r\n",), ("",), (None,), ("x",)], "b string")
    got = [r[0] for r in df.select(count_lines("b")).collect()]
    assert got == [2, 3, 1, None, 1]


def test_folding_keeps_accents_and_leading_spaces(spark):
    df = spark.createDataFrame([("Hög ",), ("hÖG",), ("Hóg",), (" hög",)], "n string")
    got = [r[0] for r in df.select(fold_case_rtrim("n")).collect()]
    assert got == ["hög", "hög", "hóg", " hög"]
    eq = df.select((collated(F.lit("Hög ")) == collated(F.lit("hÖG"))).alias("e")).first().e
    assert eq is True


def test_success_rate_groups_by_full_key(spark):
    rows = [("A", 7, 1, "X01"), ("B", 7, 0, "X02"), ("B", 7, None, "X03"), ("C", 1, None, None)]
    df = spark.createDataFrame(rows, "agent_code string, agent_nr int, success int, code_name string")
    got = {(r.agent_code, r.agent_nr): (r.success_label, r.n_operations) for r in stats.success_rate_by_agent(df).collect()}
    assert got == {("A", 7): ("100 %", 1), ("B", 7): ("0 %", 2), ("C", 1): (None, 0)}


def test_number_rule_examples(spark):
    people = spark.createDataFrame([("X", n) for n in (0, 13, 99, 100)], "code string, nr int")
    got = sorted((r.role, r.nr) for r in quality.number_violations(people, people).collect())
    assert got == [("agent", 0), ("agent", 13), ("agent", 100), ("leader", 13), ("leader", 100)]


def _leaders(spark, rows):
    schema = ("code string, nr int, salary int, first_name string, last_name string, successes int, "
              "operations int, success_share decimal(3,2)")
    return spark.createDataFrame(rows, schema)


def test_leader_intake_defaults_salary_and_rejects_conflicting_keys(spark):
    # Made-up leaders for the test, some deliberately broken.
    rows = [
        ("A", 1, None, "Ada", "Berg", None, None, None),
        ("A", 1, None, "Ada", "Berg", None, None, None),   # exact copy collapses
        ("B", 2, 0, "Bo", "Ek", None, None, None),          # salary 0 stays
        ("C", 3, 20000, "Cy", "Al", None, None, None),
        ("C", 3, 21000, "Cy", "Al", None, None, None),      # same key, other salary
        ("DD", 4, 20000, "Di", "Ok", None, None, None),     # two-letter code
        ("E", 300, 20000, "Ed", "Ur", None, None, None),    # not a tinyint
        (None, 5, 20000, "Fa", "Ny", None, None, None),
    ]
    result = rules.leader_batch(_leaders(spark, rows))
    accepted = sorted((r.code, r.nr, r.salary) for r in result.accepted.collect())
    assert accepted == [("A", 1, 13000), ("B", 2, 0)]
    reasons = sorted(((r.code or ""), r.nr, tuple(r.reasons)) for r in result.rejected.collect())
    assert reasons == [
        ("", 5, ("null_key",)),
        ("C", 3, ("repeated_key",)),
        ("C", 3, ("repeated_key",)),
        ("DD", 4, ("too_wide",)),
        ("E", 300, ("out_of_type",)),
    ]


def test_incident_intake_first_valid_row_wins_by_name_then_nr(spark):
    ts = dt.datetime
    # Made-up incident submissions for the test, some deliberately broken.
    rows = [
        ("North", 5, "Here", "u1", ts(2010, 1, 2)),
        ("North", 6, "There", "u2", ts(2010, 1, 1)),    # earlier: wins the name
        ("North ", 7, "Else", "u3", ts(2010, 1, 3)),    # other name (trailing space)
        ("South", 6, "Far", "u4", ts(2009, 1, 1)),      # wins nr 6 over North
        ("West", 8, None, "u5", ts(2009, 1, 1)),        # no place
        ("East", 9, "Near", "u6", ts(2011, 1, 1)),
        ("East", 9, "Near", "u6", ts(2011, 1, 1)),      # exact copy
    ]
    df = spark.createDataFrame(rows, "name string, nr bigint, place string, entered_by string, entered_at timestamp_ntz")
    result, log = rules.incident_batch(df)
    accepted = sorted(tuple(r) for r in result.accepted.collect())
    assert accepted == [("East", 9, "Near"), ("North ", 7, "Else"), ("South", 6, "Far")]
    reasons = sorted((r.name, r.nr, tuple(r.reasons)) for r in result.rejected.collect())
    assert reasons == [
        ("East", 9, ("repeated_name",)),
        ("North", 5, ("repeated_name",)),
        ("North", 6, ("repeated_nr",)),
        ("West", 8, ("null_place",)),
    ]
    assert sorted((r.user_name, r.name) for r in log.collect()) == [("u3", "North "), ("u4", "South"), ("u6", "East")]


def test_insert_by_name_and_defaults(spark):
    from caseledger.operators.rules import fill_default, insert_by_name

    target = spark.createDataFrame([("A", 1, 20000)], "code string, nr int, salary int")
    rows = spark.createDataFrame([(2, "B")], "nr int, code string")
    both = fill_default(insert_by_name(target, rows), "salary", 13000)
    assert sorted(tuple(r) for r in both.collect()) == [("A", 1, 20000), ("B", 2, 13000)]


def test_conform_flags_what_does_not_fit(spark):
    from pyspark.sql import types as T

    from caseledger.operators.rules import conform

    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("nr", T.IntegerType())])
    df = spark.createDataFrame([("A", "5"), ("AB", "300"), ("C", "x")], "code string, nr string")
    got = [(r.code, r.nr, tuple(r.type_flags)) for r in conform(df, schema, {"code": 1}, tinyint=("nr",)).collect()]
    assert got == [("A", 5, ()), ("AB", 300, ("code", "nr")), ("C", None, ("nr",))]


class MadeUpTables:
    """All feeds empty but for the rows given, which are made up for the test."""

    def __init__(self, spark, **rows):
        for name, schema in RAW_SCHEMAS.items():
            values = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])]
            setattr(self, name, spark.createDataFrame(values, schema))

    def get(self, name):
        return getattr(self, name)


def test_scorecard_counts_rows_that_break_each_rule(spark):
    at = dt.datetime(2020, 1, 1)
    good = dict(code_name="A12", op_type="watch", start_date="2020-01-01", end_date="2020-01-05", incident_name="one", success=1,
                leader_code="L", leader_nr=1, equipment_name="rope", equipment_nr=1, agent_code="K", agent_nr=7, entered_at=at)
    person = dict(salary=13000, first_name="Kung", last_name="Korpvinge", competence="high", speciality="x")
    tables = MadeUpTables(
        spark,
        incident=[dict(name=n, nr=i, place="x", entered_by="me", entered_at=at) for i, n in enumerate(("one", "One "))],
        leader=[dict(person, code="L", nr=13, successes=-1)],
        field_agent=[dict(person, code="K", nr=7, last_name="Other", salary=30000)],
        equipment_type=[dict(type_code=1, ordinal=16, type_name="x")],
        equipment=[dict(name="rope", nr=1, description="x", type_code=2, ordinal=1)],
        operation_finished=[good, good, dict(good, code_name="abc", end_date="2019-12-30", incident_name="none")],
        report=[dict(report_date="2017-02-30", title="t", agent_code="K", agent_nr=7, leader_code="L", leader_nr=13,
                     incident_name="one", report_type="Field", entered_at=at)],
    )
    got = {r.rule: (r.severity, r.n_rows) for r in quality.scorecard_of(tables).collect()}
    expected = {rule: 1 for rule in (
        "typed_load_flags", "equipment_type_orphans", "salary_range_violations", "ordinal_range_violations",
        "number_rule_violations", "negative_counter_violations", "report_type_violations", "code_name_violations",
        "denylisted_names", "date_order_verdicts")}
    expected |= {"operation_key_repeats": 2, "operation_exact_duplicates": 2, "collated_incident_duplicates": 2,
                 "incident_name_repeats": 0, "incident_nr_repeats": 0, "agent_equipment_orphans": 0, "missing_required_values": 0,
                 "operation_orphans": 4}  # one missing incident, and a leader number that three rows lack
    assert {rule: n for rule, (_, n) in got.items()} == expected
    assert {rule for rule, (severity, _) in got.items() if severity == "reject"} == set(quality.REJECT_RULES)


def test_scorecard_sums_the_single_checks(spark, odd_dir):
    got = {r.rule: r.n_rows for r in quality.quality_scorecard(spark, odd_dir).collect()}
    assert len(got) == 18
    for rule, n in got.items():
        check = getattr(quality, rule)(spark, odd_dir)
        if rule == "date_order_verdicts":
            check = check.where("not written_pass")
        column = next(c for c in ("n_missing", "n_copies", "n_rows") if c in check.columns)
        assert n == sum(r[column] for r in check.collect()), rule
