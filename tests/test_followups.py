"""Reports without a follow-up, from two streams whose rows arrive in any order."""

import datetime
import os

import pytest

from caseledger.sources.storage import TableStore
from caseledger.sources.tables import RAW_SCHEMAS
from caseledger.streaming import followups
from oracle import assert_same

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2020, 1, 1, 12)


def add(spark, folder, name, number, rows):
    """One more file of a feed; unnamed columns stay empty."""
    schema = RAW_SCHEMAS[name]
    whole = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(whole, schema).coalesce(1).write.parquet(f"{folder}/{name}/{number}")


def report(title, day, date="2020-01-01"):
    return {"report_date": date, "title": title, "entered_at": START + day * DAY}


def followup(title, day, date="2020-01-01"):
    return {"report_date": date, "title": title, "followup_at": START + day * DAY}


@pytest.fixture
def watched(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def run():
        paths = [f"{tmp_path}/{name}/*" for name in ("report", "report_followup")]
        followups.watch_reports(spark, *paths, store, str(tmp_path / "checkpoint"), files_per_batch=1)
        return sorted((r.title, (r.entered_at - START).days) for r in followups.unanswered_reports(store).collect())

    return run, store


def test_late_rows_change_the_answer_and_restarts_do_not(spark, tmp_path, watched):
    run, store = watched
    # Reports made up for this test: one answered on its last moment, one a moment too late.
    add(spark, tmp_path, "report", 1, [report("never", 0), report("never", 3), report("in time", 0), report("late", 0), report("open", 400)])
    add(spark, tmp_path, "report", 2, [report("no date", 0, None), report("early", 5)])
    add(spark, tmp_path, "report_followup", 1, [followup("in time", 30), {**followup("late", 30), "followup_at": START + 30 * DAY + datetime.timedelta(microseconds=1)}])
    add(spark, tmp_path, "report_followup", 2, [followup("no date", 1, None), followup("unknown", 100), followup("early", -50)])
    expected = [("late", 0), ("never", 0), ("no date", 0)]
    assert run() == expected
    assert run() == expected  # nothing new has arrived
    add(spark, tmp_path, "report_followup", 3, [followup("never", 200), followup("late", 2)])
    add(spark, tmp_path, "report", 3, [report("never", -2), report("in time", -9)])
    assert run() == [("in time", -9), ("never", -2), ("no date", 0)]

    # A batch that is written again changes nothing.
    last = store.committed_versions(followups.TIMES)[-1]
    again = spark.createDataFrame(store.read_version(followups.TIMES, last).collect(), followups.SCHEMA)
    store.write_version(again, followups.TIMES, last)
    store.write_version(again, followups.TIMES, last + 1)
    assert sorted(r.title for r in followups.unanswered_reports(store).collect()) == ["in time", "never", "no date"]


def test_without_followups_nothing_is_settled(spark, tmp_path, watched):
    add(spark, tmp_path, "report", 1, [report("only", 0)])
    add(spark, tmp_path, "report_followup", 1, [])
    assert watched[0]() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, sf001, odd_dir):
    source = os.path.join(sf001 if folder == "sf0.01" else odd_dir)
    assert_same(followups.reports_without_followup_stream(spark, source), followups.REPORTS_WITHOUT_FOLLOWUP_SQL, source)
