"""Indexes (copies sorted by student and course) on grades and enrollments, and lookups served from table copies.

An index's commit label records which source version it holds. Grades entered or corrected since then are
merged on read, so a full rebuild is needed only when the source is redelivered, rewritten or deduplicated.
Lookups never return stale rows: if no valid copy exists, they fall back to the source table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradeloom.jobs.layouts import (
    SORTED_COPY_OPTIONS,
    range_partition_and_sort,
    compute_layout_version,
    year_department_table,
)
from gradeloom.operators.joins import make_semi_join_filter, union_all
from gradeloom.operators.lookups import only
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADES, STUDENT_COURSE_KEY, TABLES
from gradeloom.sources.stored import Commit, RowFilter, StoredTable, every_row


class PairIndex:
    """A sorted copy of ``grades`` or ``enrollments``, stored in ``folder`` (by default, the records folder)."""

    def __init__(self, db: Records, name: str, folder: str | None = None):
        self.db = db
        self.spec = TABLES[name]
        path = f"{folder or db.folder}/{name}_by_student_course"
        self.copy = StoredTable(
            db.spark,
            path,
            self.spec.schema,
            key=self.spec.key,
            options=SORTED_COPY_OPTIONS,
        )

    def refresh(self) -> "PairIndex":
        """Update the index by upserting changed grades, or rebuild it if necessary. No-op if it is up to date."""
        store_commits = self._store_commits()
        pending_commits = self._behind(store_commits)
        sort_keys = [*STUDENT_COURSE_KEY, *self.spec.key]
        source_version = f"{self.db.delivery_version(self.spec.name)}-{store_commits[-1].number if store_commits else 0}"
        label = f"copy{len(self.copy.commits())}-{source_version}"
        if pending_commits is None:
            self.copy.replace(
                range_partition_and_sort(self._original(every_row), sort_keys), label
            )
        elif pending_commits:
            self.copy.upsert(
                range_partition_and_sort(
                    self._changed(pending_commits, every_row), sort_keys
                ),
                label,
            )
        return self

    def read(self, row_filter: RowFilter = every_row) -> DataFrame:
        """Read the table's current rows. Filtering by student lets Spark skip most of a large index."""
        pending_commits = self._behind(self._store_commits())
        if pending_commits is None:
            return self._original(row_filter)
        if not pending_commits:
            return self.copy.read(row_filter)
        changed = self._changed(pending_commits, row_filter)
        return union_all(
            [
                self.copy.read(row_filter).join(
                    changed, list(self.spec.key), "left_anti"
                ),
                changed,
            ]
        )

    def _original(self, row_filter: RowFilter) -> DataFrame:
        return (
            self.db.read_grades(row_filter)
            if self.spec is GRADES
            else row_filter(self.db.table(self.spec.name))
        )

    def _store_commits(self) -> list[Commit]:
        """Return the store's grade commits after the initial import."""
        return (
            self.db.store.grades.commits()[1:]
            if self.spec is GRADES and self.db.store
            else []
        )

    def _behind(self, store_commits: list[Commit]) -> list[Commit] | None:
        """Return the entry and correction commits missing from the index, or ``None`` if it needs a full rebuild."""
        label = next((commit.label for commit in self.copy.commits()[-1:]), None)
        if label is None:
            return None
        _, version, watermark = label.split("-")
        new_commits = [
            commit
            for commit in store_commits
            if commit.number > int(watermark) and not commit.is_merge
        ]
        is_ahead = int(watermark) > max(
            (commit.number for commit in store_commits), default=0
        )
        is_rewritten = any(
            commit.kind in ("replace", "delete") for commit in new_commits
        )
        if (
            is_ahead
            or is_rewritten
            or version != self.db.delivery_version(self.spec.name)
        ):
            return None
        return [commit for commit in new_commits if commit.kind != "expire"]

    def _changed(self, commits: list[Commit], row_filter: RowFilter) -> DataFrame:
        return self.db.store.grades.read(row_filter, commits).select(*self.spec.columns)


def lookup_grades(
    db: Records, row_filter: RowFilter, *, stored: bool = False
) -> DataFrame:
    """Read filtered grades, using the index if available. ``stored`` bypasses it, as it has no stored scores."""
    return (
        db.read_grades(row_filter, stored=True)
        if stored
        else PairIndex(db, GRADES.name).read(row_filter)
    )


def read_department_grades(
    db: Records, dept_id: int, *, stored: bool = False
) -> DataFrame:
    """Read the grades of a department's students, using partition pruning if the partitioned copy is up to date."""
    partitioned_table = year_department_table(db.spark, db.folder)
    last_replace = [
        commit for commit in partitioned_table.commits() if commit.kind == "replace"
    ][-1:]
    if not stored and any(
        (commit.label or "").endswith(compute_layout_version(db))
        for commit in last_replace
    ):
        return (
            partitioned_table.read_commit(*last_replace)
            .filter(col("dept_id") == dept_id)
            .select(*GRADES.columns)
        )
    student_ids = staged(only(db.students, dept_id=dept_id).select("student_id"))
    return lookup_grades(
        db, make_semi_join_filter(student_ids, ["student_id"]), stored=stored
    )
