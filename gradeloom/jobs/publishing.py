"""Materialize reports and summaries as tables, so that consumers never scan the grades."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs.following import merge_changes
from gradeloom.operators.totals import COURSE_TOTALS, course_totals
from gradeloom.session import run_concurrently
from gradeloom.sources.schemas import COUNT, ID, build_schema
from gradeloom.sources.stored import StoredTable

COURSE_TOTALS_SCHEMA = build_schema(course_id=ID, **dict.fromkeys(COURSE_TOTALS, COUNT))


def publish_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report and return the stored copy. Readers see the previous version until the write completes."""
    return StoredTable(report.sparkSession, f"{folder}/{name}").publish(report)


def publish_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write one or more reports concurrently and return the stored copies by name."""
    spark = next(iter(reports.values())).sparkSession
    published = run_concurrently(
        spark,
        [partial(publish_report, df, folder, name) for name, df in reports.items()],
    )
    return dict(zip(reports, published))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest published version of a report."""
    return StoredTable(spark, f"{folder}/{name}").read()


def course_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of per-course totals, which can serve the course dashboards."""
    return StoredTable(
        spark, f"{folder}/course_totals", COURSE_TOTALS_SCHEMA, key=["course_id"]
    )


def merge_course_changes(
    totals_table: StoredTable, label: str, added: DataFrame, removed: DataFrame
) -> None:
    """Merge grade changes made outside a store into the course totals, unless ``label`` is already committed."""
    merge_changes(totals_table, label, course_totals(added), course_totals(removed))
