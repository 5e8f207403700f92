"""Apply corrections to a grade store and record them in its history and audit log."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gradeloom.functions.dates import to_timestamp_ntz
from gradeloom.jobs.following import refresh_summaries
from gradeloom.jobs.store import GradeStore, to_stored_grades
from gradeloom.operators.corrections import (
    correction_images,
    is_applied,
    validate_updates,
)
from gradeloom.operators.joins import make_semi_join_filter, filter_new_rows, union_all
from gradeloom.operators.sieve import make_bloom_semi_join_filter
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import scratch_tables
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADE_UPDATES

_LAST_LOG_ID_KEY = "last-log"


def apply_grade_corrections(
    store: GradeStore,
    updates: DataFrame,
    run_time: date | None = None,
    *,
    delivery: int | None = None,
    spare_entered_on: date | None = None,
) -> None:
    """Apply unprocessed updates to the store, writing one history row and one audit row for each.

    Rejected updates are quarantined, including updates to archived grades, which are read-only. Pending
    updates are staged first so that Spark has accurate size statistics for them. Only the grades they
    reference are shuffled and written.

    Args:
        run_time: Fallback timestamp for updates that have none. Defaults to the current time.
        delivery: The sender's batch number, recorded in the history.
        spare_entered_on: Treat grades entered on this date as unknown. Their ids were assigned after
            the updates were sent, so any match on those ids is accidental.
    """
    store.settle()
    with scratch_tables(store.spark) as stage:
        pending = stage(
            filter_new_rows(updates, store.judged_update_ids(), "update_id")
        )
        if not pending.isEmpty():
            grades = store.grades.read(
                make_bloom_semi_join_filter(pending, ["grade_id"])
            )
            if spare_entered_on is not None:
                grades = grades.filter(~col("entered_on").eqNullSafe(spare_entered_on))
            batch_metadata = {
                "applied_at": to_timestamp_ntz(run_time or datetime.now()),
                "delivery": lit(delivery),
            }
            _write_validated_updates(
                store,
                stage(validate_updates(pending, grades)).withColumns(batch_metadata),
            )
    store.settle()
    refresh_summaries(store)


def _write_validated_updates(store: GradeStore, validated: DataFrame) -> None:
    """Append applied updates to the corrections log and rejected updates to the quarantine table."""

    def append_corrections() -> None:
        last_id = store.corrections.counter(_LAST_LOG_ID_KEY) or 0
        count = validated.filter(is_applied()).count()
        if count:
            store.corrections.append(
                correction_images(validated, last_id + 1),
                f"{_LAST_LOG_ID_KEY}-{last_id + count}",
            )

    run_concurrently(
        store.spark,
        [
            append_corrections,
            lambda: store.rejected_updates.append(validated.filter(~is_applied())),
        ],
    )


def get_effective_updates(db: Records) -> DataFrame:
    """Return the updates applied by the store, as originally sent, plus any unprocessed updates in the feed."""
    if not db.store:
        return db.grade_updates
    return union_all(
        [
            db.store.corrections.read().select(*GRADE_UPDATES.columns),
            *_get_pending_updates(db),
        ]
    )


def get_effective_change_images(db: Records) -> DataFrame:
    """Return before and after images of the marks for ``get_effective_updates``, applying pending updates last."""
    if not db.store:
        grades = make_semi_join_filter(db.grade_updates, ["grade_id"])(
            to_stored_grades(db.grades)
        )
        return correction_images(validate_updates(db.grade_updates, grades))
    validated_dfs = [
        validate_updates(
            pending, db.store.grades.read(make_semi_join_filter(pending, ["grade_id"]))
        )
        for pending in _get_pending_updates(db)
    ]
    return union_all(
        [db.store.corrections.read(), *map(correction_images, validated_dfs)]
    )


def _get_pending_updates(db: Records) -> list[DataFrame]:
    """Return the feed's unprocessed updates as a one-element list, or an empty list if there is no feed."""
    if not db.has(GRADE_UPDATES.name):
        return []
    return [
        filter_new_rows(db.grade_updates, db.store.judged_update_ids(), "update_id")
    ]
