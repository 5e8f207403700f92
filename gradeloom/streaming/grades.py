"""Streaming ingestion of grades and grade corrections.

Each micro-batch is processed by the batch job. The grade store already tracks processed records, so
redeliveries and replayed micro-batches are deduplicated without streaming state. Staying stateless also
keeps adaptive query execution enabled, which Spark disables for stateful queries.

Both streams can run concurrently if they share the same ``GradeStore`` instance.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gradeloom.jobs.corrections import apply_grade_corrections
from gradeloom.jobs.entry import ingest_grades
from gradeloom.jobs.store import GradeStore
from gradeloom.streaming.runner import LookupSource, resolve_lookup_source, start


def _start_store_query(
    stream_df: DataFrame,
    store: GradeStore,
    batch_job: Callable[[DataFrame], None],
    name: str,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.lock:
            batch_job(batch_df)
            store.compact()

    return start(
        store.spark,
        stream_df.writeStream.foreachBatch(process_batch),
        store.folder,
        name,
        every,
    )


def start_grade_entry(
    submissions: DataFrame,
    enrollments: LookupSource,
    store: GradeStore,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest submissions as they arrive. For the same student and course, the earlier batch takes precedence."""

    def ingest_batch(batch_df: DataFrame) -> None:
        ingest_grades(store, batch_df, resolve_lookup_source(enrollments))

    return _start_store_query(submissions, store, ingest_batch, "entry", every)


def start_corrections(
    updates: DataFrame, store: GradeStore, every: str | None = None
) -> StreamingQuery:
    """Apply and log corrections as they arrive. The final marks do not depend on arrival order."""
    return _start_store_query(
        updates,
        store,
        lambda batch_df: apply_grade_corrections(store, batch_df),
        "corrections",
        every,
    )
