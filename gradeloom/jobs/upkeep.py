"""Archiving and nightly maintenance for a grade store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from gradeloom.functions.dates import grade_year, years_before
from gradeloom.functions.scoring import mean_score, score_total_aggregates
from gradeloom.jobs.corrections import apply_grade_corrections
from gradeloom.jobs.entry import ingest_grades
from gradeloom.jobs.store import GradeStore
from gradeloom.operators.sieve import untouched
from gradeloom.sources.records import Records

LIVE_RETENTION_YEARS = 5


def archive_grades(
    store: GradeStore, run_date: date, retention_years: int = LIVE_RETENTION_YEARS
) -> None:
    """Move grades dated more than ``retention_years`` before the run date to the archive.

    Undated grades stay live. Only the archived rows are written; the live table just records their latest
    date as an expiry cutoff.
    """
    store.settle()
    expired_df = store.grades.read(
        lambda df: df.filter(col("graded_on") < years_before(run_date, retention_years))
    )
    if not expired_df.isEmpty():
        store.archive.append(expired_df.withColumn("archived_on", lit(run_date)))
        store.settle()


def year_summary(store: GradeStore, run_date: date) -> DataFrame:
    """Return the grade count, count entered on the run date and mean of current marks per store and year."""
    return (
        store.all_grades(less=untouched)
        .groupBy("store", grade_year())
        .agg(
            count("*").alias("grade_count"),
            count_if(col("entered_on") == run_date).alias("entered_count"),
            *score_total_aggregates(),
        )
        .select(
            "store",
            "grade_year",
            "grade_count",
            "entered_count",
            mean_score().alias("average"),
        )
    )


def run_nightly_cycle(records: Records, store: GradeStore, run_date: date) -> DataFrame:
    """Ingest, correct, archive and compact grades, then publish and return the yearly summary.

    Grades in ``records`` that are missing from the store are imported first. The feeds may be incremental
    or contain the full history. To recover from an interrupted run, rerun with the same date.
    """
    store.import_delivered(records)
    ingest_grades(store, records.grade_submissions, records.enrollments, run_date)
    apply_grade_corrections(
        store, records.grade_updates, run_date, spare_entered_on=run_date
    )
    archive_grades(store, run_date)
    store.compact()
    return store.summary.publish(year_summary(store, run_date))
