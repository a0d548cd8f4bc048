"""Watch over reports and their follow-ups as both arrive.

One streaming query reads both feeds and keeps, per report, three times in Spark's state
store: its earliest entry, its earliest follow-up and its latest.  They decide everything:
a report was followed up in time exactly when its earliest follow-up meets the deadline.

A join of two streams would have to forget rows behind a watermark, and a row that arrives
years late would be lost.  Smallest and largest values need no watermark, and neither the
order of arrival nor a replayed batch changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.plans.registry import Registry
from caseledger.sources.storage import TableStore
from caseledger.sources.tables import RAW_SCHEMAS
from caseledger.streaming.ingest import feed_path

TIMES = "stream_report_times"
KEY = ("report_date", "title", "unmatched")
SCHEMA = "report_date string, title string, unmatched string, entered_at timestamp_ntz, first_followup timestamp_ntz, last_followup timestamp_ntz"


def report_times(reports: DataFrame, followups: DataFrame) -> DataFrame:
    """Per report key: earliest entry, earliest and latest follow-up.

    Keys with a null part match nothing, so ``unmatched`` keeps their reports and follow-ups
    apart.
    """
    none = F.lit(None).cast("timestamp_ntz")
    apart = lambda side: F.when(F.col("report_date").isNull() | F.col("title").isNull(), side).alias("unmatched")
    entered = reports.select("report_date", "title", apart("report"), "entered_at", none.alias("followup_at"))
    followed = followups.select("report_date", "title", apart("followup"), none.alias("entered_at"), "followup_at")
    return entered.unionByName(followed).groupBy(*KEY).agg(*_extremes("entered_at", "followup_at", "followup_at"))


def _extremes(entered: str, first: str, last: str) -> list[F.Column]:
    return [F.min(entered).alias("entered_at"), F.min(first).alias("first_followup"), F.max(last).alias("last_followup")]


def watch_reports(
    spark: SparkSession, report_path: str, followup_path: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Read what has arrived since the last run; each batch stores the reports it changed."""

    def stream(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    query = (
        report_times(stream("report", report_path), stream("report_followup", followup_path))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: store.write_version(changed, TIMES, batch_id + 1))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def unanswered_reports(store: TableStore, days: int = 30) -> DataFrame:
    """Reports without a follow-up within ``days`` of their entry, as far as that is settled.

    It is settled once any follow-up is dated after the report's deadline.
    """
    times = store.read_all_versions(TIMES, SCHEMA).groupBy(*KEY).agg(*_extremes("entered_at", "first_followup", "last_followup"))
    latest = times.agg(F.max("last_followup")).first()[0]
    deadline = F.col("entered_at") + F.make_dt_interval(F.lit(days))
    in_time = F.coalesce(F.col("first_followup") <= deadline, F.lit(False))
    settled = deadline < F.lit(str(latest) if latest else None).cast("timestamp_ntz")
    return times.where(settled & ~in_time).select("report_date", "title", "entered_at")


def reports_without_followup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reports and follow-ups; the reports that nobody followed up in time."""
    store = Registry(spark, source_dir).store
    paths = [feed_path(source_dir, name) for name in ("report", "report_followup")]
    watch_reports(spark, *paths, store, f"{store.root}/streams/followups/checkpoint")
    return unanswered_reports(store)


# Every report looks for a follow-up within its deadline.
REPORTS_WITHOUT_FOLLOWUP_SQL = """
WITH r AS (SELECT report_date, title, min(entered_at) AS entered_at FROM report GROUP BY ALL)
SELECT * FROM r
WHERE entered_at + INTERVAL 30 DAY < (SELECT max(followup_at) FROM report_followup)
  AND NOT EXISTS (SELECT 1 FROM report_followup f WHERE f.report_date = r.report_date AND f.title = r.title
                  AND f.followup_at <= r.entered_at + INTERVAL 30 DAY)
"""
