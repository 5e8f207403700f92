"""Incremental maintenance of materialized grade totals.

Each commit to the totals is labelled with the last grades commit it includes. A refresh reads only the
commits after that watermark, so neither an interruption nor a replay can double-count a change.
"""

from collections.abc import Callable
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gradeloom.functions.scoring import MARK_COLUMNS
from gradeloom.operators.joins import lookup_join, union_all
from gradeloom.operators.summaries import (
    ENTITY_TOTALS,
    format_entity_summary,
    entity_totals,
    merge_totals,
)
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import scratch_tables
from gradeloom.sources.schemas import COUNT, ID, STUDENT_COURSE_KEY, build_schema
from gradeloom.sources.stored import Commit, StoredTable
from gradeloom.sources.stored_grades import (
    ARCHIVED,
    CORRECTED,
    StoredGrades,
    build_step_label,
)

ENTITIES = ("student", "course")


def follow_grades(
    source: StoredGrades | StoredTable,
    totals: StoredTable,
    totals_of: Callable[[DataFrame], DataFrame],
    *,
    live_only: bool = False,
) -> None:
    """Refresh ``totals`` to equal ``totals_of`` applied to all grades in a store or a table written by the load job.

    A full recompute runs only on the first refresh, or after the grades were replaced or deduplicated.

    Args:
        totals: Target table, keyed by the grouping columns of ``totals_of``. Keys with no grades left are dropped.
        live_only: Whether to exclude archived grades from the totals.
    """
    is_store = isinstance(source, StoredGrades)
    grades, watermark_key = (source.grades, "store") if is_store else (source, "loaded")
    commits = grades.commits()
    watermark = totals.counter(watermark_key)
    new_commits = [
        commit
        for commit in commits
        if commit.number > (watermark or 0) and not commit.is_merge
    ]
    if not new_commits:
        return
    label = f"{watermark_key}-{commits[-1].number}"
    incremental_kinds = {"append", "upsert", "expire"} if is_store else {"append"}
    if watermark is None or any(
        commit.kind not in incremental_kinds for commit in new_commits
    ):
        snapshot = (
            source.all_grades(commits=commits)
            if is_store and not live_only
            else grades.read(commits=commits)
        )
        totals.replace(totals_of(snapshot), label)
        return

    added = [
        grades.read_commit(
            *(commit for commit in new_commits if commit.kind == "append")
        )
    ]
    removed = [grades.read_commit()]
    if is_store:
        change_images = _read_step_output(source.corrections, CORRECTED, new_commits)
        for dfs, prefix in ((added, "new"), (removed, "old")):
            dfs.append(
                change_images.select(
                    *STUDENT_COURSE_KEY,
                    *(col(f"{prefix}_{mark}").alias(mark) for mark in MARK_COLUMNS),
                )
            )
        if live_only:
            removed.append(_read_step_output(source.archive, ARCHIVED, new_commits))
    merge_changes(
        totals, label, totals_of(union_all(added)), totals_of(union_all(removed))
    )


def merge_changes(
    totals: StoredTable, label: str, added: DataFrame, removed: DataFrame
) -> None:
    """Merge the totals of added and removed grades into ``totals``. No-op if ``label`` is already committed.

    Only changed keys are upserted, unless a key has no grades left, in which case the table is rewritten without it.
    """
    if totals.has_label(label):
        return
    with scratch_tables(totals.spark) as stage:
        delta = stage(merge_totals(totals.key, added, removed=removed))
        changed_keys = delta.select(*totals.key)
        existing = totals.read(
            lambda df: lookup_join(
                df, changed_keys, totals.key, "left_semi", nulls_match=True
            )
        )
        tenths_if_scored = when(col("scored_count") > 0, col("tenths_sum"))
        updated = stage(
            merge_totals(totals.key, existing, delta).withColumn(
                "tenths_sum", tenths_if_scored
            )
        )
        if updated.filter("grade_count = 0").isEmpty():
            totals.upsert(updated, label)
        else:
            unchanged = lookup_join(
                totals.read(), changed_keys, totals.key, "left_anti", nulls_match=True
            )
            totals.replace(
                union_all([unchanged, updated.filter("grade_count > 0")]), label
            )
    totals.merge_changes()


def summary_table(store: StoredGrades, entity: str) -> StoredTable:
    """Return the store's per-student or per-course summary table, covering live and archived grades."""
    schema = build_schema(entity_id=ID, **dict.fromkeys(ENTITY_TOTALS, COUNT))
    return StoredTable(
        store.spark, f"{store.folder}/{entity}_summary", schema, key=["entity_id"]
    )


def refresh_summaries(store: StoredGrades, *, start: bool = False) -> None:
    """Refresh the store's summary tables. Once initialized with ``start``, every job that changes grades does this."""
    tables = {entity: summary_table(store, entity) for entity in ENTITIES}
    refresh_tasks = [
        partial(follow_grades, store, table, partial(entity_totals, entity=entity))
        for entity, table in tables.items()
        if start or table.exists()
    ]
    run_concurrently(store.spark, refresh_tasks)


def read_summaries(store: StoredGrades, bookmark: str | None = None) -> DataFrame:
    """Return both summaries with an ``entity`` column, either current or as of the first use of ``bookmark``."""
    summaries = []
    for entity in ENTITIES:
        table = summary_table(store, entity)
        if bookmark:
            table.append(table.read_commit(), bookmark)
        commits = list(
            takewhile(
                lambda commit: not bookmark or commit.label != bookmark, table.commits()
            )
        )
        summaries.append(
            format_entity_summary(table.read(commits=commits)).select(
                lit(entity).alias("entity"), "*"
            )
        )
    return union_all(summaries)


def _read_step_output(
    table: StoredTable, step: str, grade_commits: list[Commit]
) -> DataFrame:
    """Read the rows that ``step`` wrote to its own table before making ``grade_commits`` to the live grades."""
    labels = {commit.label for commit in grade_commits}
    return table.read_commit(
        *(
            commit
            for commit in table.commits()
            if build_step_label(step, commit) in labels
        )
    )
