"""Persist validation results for uploads, whose rows may arrive across several batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradeloom.operators.entry import as_aborted, is_accepted
from gradeloom.operators.joins import (
    make_semi_join_filter,
    matched,
    filter_new_rows,
    union_all,
    unmatched,
)
from gradeloom.sources.folders import scratch_tables
from gradeloom.sources.schemas import GRADE_SUBMISSIONS
from gradeloom.sources.stored import StoredTable
from gradeloom.sources.stored_grades import REJECTED_SUBMISSIONS_SCHEMA

_UPLOAD_KEY = ["upload_id"]


def route_uploads(
    submissions: DataFrame,
    validator: Callable[..., DataFrame],
    folder: str,
    *,
    whole_upload: bool = True,
) -> DataFrame:
    """Route new submissions to ``accepted_uploads`` or ``refused_uploads`` and return all outcomes so far.

    Rejections are final. With ``whole_upload``, a rejection also applies to the upload's later rows, and a
    late-arriving invalid row rolls back the upload's previously accepted rows.

    Args:
        validator: Validates submissions. Must accept a ``whole_upload`` keyword argument.
    """
    spark = submissions.sparkSession
    key = GRADE_SUBMISSIONS.key
    accepted = StoredTable(
        spark, f"{folder}/accepted_uploads", GRADE_SUBMISSIONS.schema, key=key
    )
    rejected = StoredTable(
        spark, f"{folder}/refused_uploads", REJECTED_SUBMISSIONS_SCHEMA, key=key
    )

    def read_outcomes() -> DataFrame:
        return union_all([accepted.read(), rejected.read()]).select(
            "submission_id", "upload_id", "error_code", "reason"
        )

    _remove_rejected_rows(accepted, rejected)
    with scratch_tables(spark) as stage:
        has_history = rejected.exists()
        pending = (
            stage(filter_new_rows(submissions, read_outcomes(), "submission_id"))
            if has_history
            else submissions
        )
        validated = stage(validator(pending, whole_upload=whole_upload))
        valid_df, invalid_df = validated.filter(is_accepted()), validated.filter(
            ~is_accepted()
        )
        if whole_upload and has_history:
            rejected_upload_ids = stage(
                rejected.read(make_semi_join_filter(valid_df, _UPLOAD_KEY)).select(
                    *_UPLOAD_KEY
                )
            )
            rollback_df = accepted.read(make_semi_join_filter(invalid_df, _UPLOAD_KEY))
            invalid_df = union_all(
                [
                    invalid_df,
                    *map(
                        as_aborted,
                        (
                            matched(valid_df, rejected_upload_ids, _UPLOAD_KEY),
                            rollback_df,
                        ),
                    ),
                ]
            )
            valid_df = unmatched(valid_df, rejected_upload_ids, _UPLOAD_KEY)
        rejected.append(invalid_df)
        _remove_rejected_rows(accepted, rejected)
        accepted.append(valid_df)
    return read_outcomes()


def _remove_rejected_rows(accepted: StoredTable, rejected: StoredTable) -> None:
    """Delete accepted rows found in the latest ``rejected`` commit. That commit is written first, so no row is lost."""
    if accepted.exists():
        rollback_df = accepted.read(
            make_semi_join_filter(
                rejected.read_commit(*rejected.commits()[-1:]), accepted.key
            )
        )
        if not rollback_df.isEmpty():
            accepted.delete(rollback_df)
