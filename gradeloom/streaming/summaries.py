"""Summary tables that are incrementally maintained from a stream and readable after every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from gradeloom.jobs.following import follow_grades
from gradeloom.jobs.publishing import COURSE_TOTALS_SCHEMA
from gradeloom.operators import summaries
from gradeloom.operators.totals import course_totals
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import COUNT, DATE, GRADES, ID, build_schema
from gradeloom.sources.stored import COMPACT_BEYOND, StoredTable
from gradeloom.streaming.runner import start


def course_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table maintained by ``start_course_totals``."""
    return StoredTable(
        spark,
        f"{folder}/streamed_course_totals",
        COURSE_TOTALS_SCHEMA,
        key=["course_id"],
    )


def student_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table maintained by ``start_student_totals``."""
    schema = build_schema(
        student_id=ID,
        grade_count=COUNT,
        tenths_sum=COUNT,
        scored_count=COUNT,
        last_graded_on=DATE,
    )
    return StoredTable(
        spark, f"{folder}/streamed_student_totals", schema, key=["student_id"]
    )


def entry_volume_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table maintained by ``start_entry_volume``."""
    schema = build_schema(
        entry_day=DATE, **dict.fromkeys(summaries.ENTRY_COUNTS, COUNT)
    )
    return StoredTable(spark, f"{folder}/daily_entry_volume", schema, key=["entry_day"])


def _start_upsert_query(
    totals_df: DataFrame, table: StoredTable, every: str | None
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation that changed in each micro-batch.

    Each write holds the new totals instead of deltas, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)
        table.compact(COMPACT_BEYOND)

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    folder, name = table.path.rsplit("/", 1)
    return start(table.spark, writer, folder, name, every)


def start_course_totals(
    grades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``course_totals_table`` up to date from a stream of grades."""
    return _start_upsert_query(
        course_totals(grades), course_totals_table(grades.sparkSession, folder), every
    )


def start_student_totals(
    grades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``student_totals_table`` up to date from a stream of grades."""
    table = student_totals_table(grades.sparkSession, folder)
    return _start_upsert_query(summaries.student_summary_totals(grades), table, every)


def maintain_course_totals(
    records: Records, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``course_totals_table`` in sync with the grades in ``records``, from input files or job writes."""
    return _maintain_totals(
        records, course_totals_table(records.spark, folder), course_totals, every
    )


def maintain_student_totals(
    records: Records, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``student_totals_table`` in sync with the grades in ``records``, from input files or job writes."""
    return _maintain_totals(
        records,
        student_totals_table(records.spark, folder),
        summaries.student_summary_totals,
        every,
    )


def _maintain_totals(
    records: Records,
    table: StoredTable,
    compute_totals: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Maintain totals from the input files or, if jobs manage the grades table, from their committed writes.

    A file stream cannot distinguish a committed write from an aborted one, or a correction from a new grade.
    For a job-managed table, a rate stream only triggers micro-batches, each merging the writes since the last.
    """
    source_table = records.written(GRADES.name)
    if source_table is None:
        return _start_upsert_query(
            compute_totals(records.stream(GRADES.name)), table, every
        )
    trigger_stream = (
        records.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = trigger_stream.writeStream.foreachBatch(
        lambda _batch_df, _batch_id: follow_grades(source_table, table, compute_totals)
    )
    folder, name = table.path.rsplit("/", 1)
    return start(records.spark, writer, folder, f"{name}_from_writes", every)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the micro-batch's logged start time.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def start_entry_volume(
    submissions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``entry_volume_table`` up to date from a stream of submissions, updating past days for late data."""
    table = entry_volume_table(submissions.sparkSession, folder)

    def merge_batch(counts_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has_label(label):
            # A replayed batch is already counted, but Spark commits its state only if the batch is evaluated.
            counts_df.count()
        else:
            table.replace(summaries.merge_entry_volume(table.read(), counts_df), label)

    writer = (
        _deduplicate_stream(summaries.compute_entry_counts(submissions))
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    return start(table.spark, writer, folder, "daily_entry_volume", every)
