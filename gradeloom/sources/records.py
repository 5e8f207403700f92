"""Read the academic records using their declared schemas."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gradeloom.functions.dates import to_timestamp_ntz
from gradeloom.functions.scoring import (
    MARK_COLUMNS,
    SCORE_COLUMNS,
    entry_status,
    exam_average,
)
from gradeloom.sources.folders import (
    digest,
    escape_glob,
    fingerprint_files,
    list_matching_paths,
)
from gradeloom.sources.schemas import DATE, GRADES, ID, TABLES, TIMESTAMP, build_schema
from gradeloom.sources.stored import RowFilter, StoredTable, every_row
from gradeloom.sources.stored_grades import StoredGrades

# Limiting the micro-batch size also limits how many rows per key a streaming task can receive at once.
FILES_PER_BATCH = 256

_REVISION = "revision"

_ISO_PARSERS = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the named table's schema. The schema is never inferred."""
    return spark.read.schema(TABLES[table].schema).parquet(escape_glob(path))


def apply_defaults(
    df: DataFrame, table: str, run_time: date | None = None
) -> DataFrame:
    """Add the table's missing columns with their default values.

    A missing column is set to ``run_time`` if that is its declared default, and to null otherwise.
    Explicit nulls are preserved.
    """
    spec = TABLES[table]
    defaults = {}
    for column in spec.schema:
        if column.name not in df.columns:
            use_run_time = (
                run_time is not None and column.name in spec.run_time_defaults
            )
            defaults[column.name] = (
                to_timestamp_ntz(run_time)
                if use_run_time
                else lit(None).cast(column.dataType)
            )
    return df.withColumns(defaults).select(*spec.columns)


def from_rows(
    spark: SparkSession,
    table: str,
    rows: Iterable[Sequence],
    columns: Sequence[str] | None = None,
    run_time: date | None = None,
) -> DataFrame:
    """Create a small DataFrame from literal rows, with values in schema order or in the order of ``columns``.

    Dates and timestamps may be ISO strings. Raises ``ValueError`` if a row has the wrong length or
    a missing key, or if a table other than a feed has duplicate keys.
    """
    spec = TABLES[table]
    input_schema = StructType([spec.schema[name] for name in columns or spec.columns])
    parsed_rows = [_parse_row(row, input_schema) for row in rows]
    keys = [tuple(row.get(name) for name in spec.key) for row in parsed_rows]
    if any(None in key for key in keys):
        raise ValueError(f"Every row of {table} needs its key {spec.key}")
    if not spec.is_feed and len(set(keys)) < len(keys):
        raise ValueError(f"Rows of {table} may not repeat their key {spec.key}")
    df = spark.createDataFrame(
        [tuple(row.values()) for row in parsed_rows], input_schema
    )
    return apply_defaults(df, table, run_time)


def _parse_row(row: Sequence, schema: StructType) -> dict:
    values = {}
    for column, value in zip(schema, row, strict=True):
        is_iso_string = isinstance(value, str) and column.dataType in _ISO_PARSERS
        values[column.name] = (
            _ISO_PARSERS[column.dataType](value) if is_iso_string else value
        )
    return values


def _table(name: str) -> property:
    return property(lambda records: records.table(name), doc=f"The ``{name}`` table.")


class Records:
    """Lazily opened tables and feeds in one folder.

    A table is read either from its source files, ``<name>.parquet`` (a file or a folder), or from the stored
    table ``<name>`` written by the validated load or a generator. One job's output can therefore be the next
    job's input. Once a grade store has imported the grades, ``grades`` returns the store's live and archived
    rows. Grades delivered later are ingested by the next job that writes to the store. If a job has only
    revised source rows, for example to flag graduates, source rows with new keys are included as they arrive.

    Args:
        store_dir: A folder to check for a grade store before falling back to ``folder``.
    """

    departments = _table("departments")
    students = _table("students")
    courses = _table("courses")
    enrollments = _table("enrollments")
    grades = _table("grades")
    attendance = _table("attendance")
    coursework = _table("coursework")
    coursework_scores = _table("coursework_scores")
    logins = _table("logins")
    teacher_courses = _table("teacher_courses")
    grade_submissions = _table("grade_submissions")
    grade_updates = _table("grade_updates")
    course_credits = _table("course_credits")
    compulsory_courses = _table("compulsory_courses")
    study_plans = _table("study_plans")

    def __init__(self, spark: SparkSession, folder: str, store_dir: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.store_dir = store_dir
        self._opened: dict[str, DataFrame] = {}

    def parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> StoredTable:
        """Return the ``StoredTable`` that jobs write the named table to in this folder."""
        spec = TABLES[name]
        return StoredTable(
            self.spark, f"{self.folder}/{name}", spec.schema, key=spec.key
        )

    def set_aside(self, name: str) -> StoredTable:
        """Return the quarantine table for duplicates of the named table. ``kept_id`` identifies the retained row."""
        spec = TABLES[name]
        path = f"{self.folder}/quarantine/repeated_{name}"
        return StoredTable(
            self.spark, path, build_schema(spec.schema, kept_id=ID), key=spec.key
        )

    def revision_label(self, name: str) -> str | None:
        """Return the commit label for a rewrite of the named table. Call this before reading the table.

        The label fingerprints the source files so that readers can detect later arrivals. Returns ``None``
        for a loaded or generated table, which must not pick up unvalidated files.
        """
        commits = self.stored(name).commits()
        if (commits and not self._revised_version(name)) or not self._has_files(name):
            return None
        return f"{_REVISION}-{len(commits)}-{fingerprint_files(self.spark, self.parquet_path(name))}"

    @cached_property
    def store(self) -> StoredGrades | None:
        """The grade store, or ``None`` if there is none."""
        stores = (
            StoredGrades(self.spark, folder)
            for folder in (self.store_dir, self.folder)
            if folder
        )
        return next((store for store in stores if store.grades.exists()), None)

    def written(self, name: str) -> StoredGrades | StoredTable | None:
        """Return the grade store or stored table that supersedes ``<name>.parquet``, if a job has written one."""
        if name == GRADES.name and self.store:
            return self.store
        table = self.stored(name)
        return table if table.exists() else None

    def has(self, name: str) -> bool:
        return bool(self.written(name)) or self._has_files(name)

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of the named table, pinned to the files it had on first access."""
        if name not in self._opened:
            self._opened[name] = (
                self.read_grades() if name == GRADES.name else self.delivered(name)
            )
        return self._opened[name]

    def read_grades(
        self,
        row_filter: RowFilter = every_row,
        *,
        stored: bool = False,
        live_only: bool = False,
    ) -> DataFrame:
        """Read the grades, optionally restricted by ``row_filter``.

        Args:
            stored: Include the ``average`` and ``status`` assigned on entry. After coursework entry or
                corrections, these differ from the values computed from the marks.
            live_only: Exclude archived grades.
        """
        if self.store:
            grades = (
                self.store.grades.read(row_filter)
                if live_only
                else self.store.all_grades(row_filter)
            )
            return grades.select(*GRADES.columns, *(SCORE_COLUMNS if stored else ()))
        grades = row_filter(self.delivered(GRADES.name))
        return (
            grades.withColumns({"average": exam_average(), "status": entry_status()})
            if stored
            else grades
        )

    @property
    def original_grades(self) -> DataFrame:
        """All grades with their original marks and scores, used as the baseline for replaying corrections."""
        if not self.store:
            return self.read_grades(stored=True)
        uncorrected = self.store.all_grades().withColumns(
            {mark: col(f"first_{mark}") for mark in MARK_COLUMNS}
        )
        return uncorrected.select(*GRADES.columns, *SCORE_COLUMNS, "coursework_points")

    def raw(self, name: str) -> DataFrame:
        """Read ``<name>.parquet`` even if a job has superseded it. Fall back to ``table`` if it does not exist."""
        return (
            read_table(self.spark, self.parquet_path(name), name)
            if self._has_files(name)
            else self.table(name)
        )

    def is_delivered(self, name: str) -> bool:
        return self.stored(name).exists() or self._has_files(name)

    def delivered(self, name: str) -> DataFrame:
        """Read the loaded or revised table, falling back to its source files. Grade store changes are ignored."""
        stored_table = self.stored(name)
        if not stored_table.exists():
            return read_table(self.spark, self.parquet_path(name), name)
        if not self._unrevised_version(name):
            return stored_table.read()
        new_rows = self.set_aside(name).without_stored(
            stored_table.without_stored(self.raw(name))
        )
        return stored_table.read().unionByName(new_rows)

    def delivery_version(self, name: str) -> str:
        """Return a digest that changes when the table is redelivered or reloaded. Grade store changes are ignored."""
        commits = self.stored(name).commits()
        if commits or not self._has_files(name):
            return digest(commits[-1:], self._unrevised_version(name))
        return fingerprint_files(self.spark, self.parquet_path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the files of ``<name>.parquet``, oldest first. Fails if a job's output has superseded them."""
        if self.written(name):
            raise ValueError(
                f"Jobs have written {name} in {self.folder}, so its delivered files are not the table"
            )
        if not self._has_files(name):
            raise FileNotFoundError(f"There is no {self.parquet_path(name)} to follow")
        # A file stream accepts a single file only as a glob; the braces form one that also matches a folder.
        glob = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLES[name].schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)

    def _revised_version(self, name: str) -> str | None:
        """Return the source file fingerprint recorded by the latest commit, if that commit is a revision."""
        label = (
            next((commit.label for commit in self.stored(name).commits()[-1:]), None)
            or ""
        )
        return label.rpartition("-")[2] if label.startswith(f"{_REVISION}-") else None

    def _unrevised_version(self, name: str) -> str | None:
        """Return the current source file fingerprint, if the files have changed since the last revision."""
        revised_version = self._revised_version(name)
        if not (revised_version and self._has_files(name)):
            return None
        current_version = fingerprint_files(self.spark, self.parquet_path(name))
        return None if current_version == revised_version else current_version

    def _has_files(self, name: str) -> bool:
        return bool(
            list_matching_paths(self.spark, escape_glob(self.parquet_path(name)))
        )
