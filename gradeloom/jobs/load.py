"""Validate raw records and load them into clean tables, quarantining invalid rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from gradeloom.jobs.following import refresh_summaries
from gradeloom.jobs.store import GradeStore
from gradeloom.operators.integrity import LOADED, find_duplicate_rows, with_load_outcome
from gradeloom.operators.joins import union_all
from gradeloom.session import run_in_dependency_order
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import (
    GRADES,
    STUDENT_COURSE_KEY,
    TABLES,
    TEXT,
    build_schema,
)
from gradeloom.sources.stored import StoredTable

LOADED_TABLES = tuple(
    name for name, spec in TABLES.items() if not (spec.is_feed or spec.is_curriculum)
)


def quarantine_table(target: Records, table_name: str) -> StoredTable:
    """Return the quarantine table that holds the given table's rejected rows and their ``outcome``."""
    spec = TABLES[table_name]
    schema = build_schema(spec.schema, outcome=TEXT)
    return StoredTable(
        target.spark, f"{target.folder}/quarantine/{table_name}", schema, key=spec.key
    )


def load_table(target: Records, table_name: str, df: DataFrame) -> None:
    """Validate rows against the table's rules, append the valid ones and quarantine the rest.

    ``df`` must have unique keys and be deterministic across reads, as file sources are. Rows whose
    key is already loaded are skipped. Rejected rows are revalidated whenever they are resent, so
    they leave the quarantine once they, or their parent rows, have been fixed.
    """
    spec = TABLES[table_name]
    table = target.stored(table_name)
    quarantine = quarantine_table(target, table_name)
    parent_dfs = {
        parent: target.stored(parent).read() for parent in spec.parents.values()
    }
    new_df = table.without_stored(df)
    rejected_df = with_load_outcome(new_df, spec, parent_dfs, table.read()).filter(
        col("outcome") != LOADED
    )
    not_resent_df = quarantine.read().join(
        new_df.hint("merge"), list(spec.key), "left_anti"
    )
    quarantine.replace(union_all([rejected_df, not_resent_df]))
    # Anti-join against the stored quarantine to avoid running the validation joins a second time.
    table.append(quarantine.without_stored(new_df))


def load_records(target: Records, batches: Mapping[str, Sequence[DataFrame]]) -> None:
    """Load each table's batches in order, with parent tables first and independent tables concurrently.

    Curriculum tables are not validated, and each batch overwrites the previous one. If the target has a
    grade store, the newly loaded grades are also imported into it.
    """

    def load_batches(table_name: str) -> None:
        for batch_df in batches.get(table_name, ()):
            if TABLES[table_name].is_curriculum:
                target.stored(table_name).replace(batch_df)
            else:
                load_table(target, table_name, batch_df)

    run_in_dependency_order(
        target.spark,
        load_batches,
        {name: TABLES[name].parents.values() for name in batches},
    )
    if GRADES.name in batches and target.store:
        GradeStore(target.spark, target.store.folder).import_delivered(target)


def build_load_report(target: Records) -> DataFrame:
    """Return row counts per table and outcome, computed from the stored tables and their quarantines."""
    outcome_dfs = []
    for name in LOADED_TABLES:
        table_name_col = lit(name).alias("table_name")
        outcome_dfs.append(
            target.stored(name)
            .read()
            .select(table_name_col, lit(LOADED).alias("outcome"))
        )
        outcome_dfs.append(
            quarantine_table(target, name).read().select(table_name_col, "outcome")
        )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def deduplicate_by_student_course(
    target: Records, table_name: str, source: Records
) -> DataFrame:
    """Overwrite the table with the source's first row per student and course; return all duplicates removed so far.

    Duplicates are quarantined first, each with the ``kept_id`` of the retained row. If the target has a
    grade store, its grades are deduplicated instead, because those are the ones readers see. Retained
    grades keep their original marks and their history.
    """
    spec = TABLES[table_name]
    (id_col,) = spec.key
    if spec is GRADES and target.store:
        store = GradeStore(target.spark, target.store.folder)
        store.settle()
        duplicates_df = staged(
            find_duplicate_rows(store.all_grades(), STUDENT_COURSE_KEY, id_col)
        )
        if not duplicates_df.isEmpty():
            store.repeats.append(duplicates_df)
            store.settle()
        refresh_summaries(store)
        return store.repeats.read().select(*spec.columns, "kept_id")
    revision = target.revision_label(table_name)
    duplicates_table = target.set_aside(table_name)
    source_df = source.table(table_name)
    duplicates_table.append_new(
        find_duplicate_rows(source_df, STUDENT_COURSE_KEY, id_col)
    )
    target.stored(table_name).replace(
        duplicates_table.without_stored(source_df), revision
    )
    return duplicates_table.read()
