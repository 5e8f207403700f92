"""Parquet tables with atomic commits, safe against interrupted jobs.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and appending to one can
leave a partial batch behind. Every write therefore goes to a new commit folder, and readers use only
the folders that Spark marked with ``_SUCCESS``::

    grades/commit=00000001-replace/
    grades/commit=00000002-append/
    grades/commit=00000003-upsert-corrections-1/
    grades/commit=00000004-expire_20210630-archived-1/

Incremental commits contain only the changed rows, and files are never overwritten or deleted. Concurrent
writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from gradeloom.session import unless_set
from gradeloom.sources.folders import escape_glob, list_matching_paths
from gradeloom.sources.schemas import TEXT, build_schema

# The number of small commits a table may accumulate before compaction is worthwhile.
COMPACT_BEYOND = 64

# Spark launches a job to list any folder with over 32 subfolders, which is slower when there are only a few dozen.
_PARTITION_DISCOVERY_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128"
}

_LABEL_PATTERN = r"[\w.-]+"
_COMMIT_KIND_PATTERN = r"(replace|append|upsert|delete|expire)(?:_(\d+))?"
_COMMIT_FOLDER_RE = re.compile(
    rf"/(commit=(\d+)-{_COMMIT_KIND_PATTERN}(?:-({_LABEL_PATTERN}))?)(?:/_SUCCESS)?$"
)

# Filters a DataFrame. It must depend only on columns that upserts never change.
RowFilter = Callable[[DataFrame], DataFrame]

# Takes a left DataFrame, a right DataFrame and a join key, and returns the left rows with no match on the right.
AntiJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Callbacks invoked with the table after each successful commit by this application.
commit_listeners: list[Callable[["StoredTable"], None]] = []


def every_row(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the default ``RowFilter``."""
    return rows


class Commit(NamedTuple):
    """One write to a table.

    ``reach`` is the first commit number that a merge covers, or an expiry's inclusive cutoff date as YYYYMMDD.
    """

    number: int
    kind: str
    reach: int | None
    label: str | None
    path: str

    @property
    def is_merge(self) -> bool:
        return self.reach is not None and self.kind != "expire"


class StoredTable:
    """A merge-on-read table, made up of its latest replace commit and the incremental commits since.

    Args:
        schema: Rows are cast to this schema on write, and the table reads as empty before the first write.
            If omitted, the schema is taken from the data.
        key: The primary key columns, used by ``upsert``, ``delete`` and ``without_stored``.
        dated_by: The date column that ``expire`` filters on.
        partition_by: Columns to partition each commit by, to enable partition pruning.
        options: Parquet writer options.

    Writes take an optional ``label`` as an idempotency key: a write is skipped if a completed commit
    already has that label, which makes it safe to replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        self.partition_by = list(partition_by)
        self.options = dict(options or {})

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._list("commit=*/_SUCCESS")

    def exists(self) -> bool:
        return bool(self.commits())

    def has_label(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def counter(self, name: str) -> int | None:
        """Return the number in the latest ``<name>-<number>`` label, which lets jobs track progress without a scan."""
        labels = [
            commit.label
            for commit in self.commits()
            if re.fullmatch(rf"{name}--?\d+", commit.label or "")
        ]
        return int(labels[-1].removeprefix(f"{name}-")) if labels else None

    def read(
        self,
        row_filter: RowFilter = every_row,
        commits: Sequence[Commit] | None = None,
        anti_join: AntiJoin | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, either current or as of ``commits``. Later writes do not affect the result.

        ``row_filter`` is applied before upserts are joined with the base rows, so a selective read shuffles only
        the matching rows, however many others have changed. ``anti_join`` overrides how superseded rows are dropped.
        """
        active_commits = _get_active_commits(
            self.commits() if commits is None else commits
        )
        base_commits, upserts, deletes = (
            [commit for commit in active_commits if commit.kind in kinds]
            for kinds in (("replace", "append"), ("upsert",), ("delete",))
        )
        rows = row_filter(self._unexpired(upserts or base_commits, active_commits))
        if len(upserts) > 1:
            latest_first_window = Window.partitionBy(*self._needed_key()).orderBy(
                desc("commit")
            )
            rows = rows.withColumn(
                "_age", row_number().over(latest_first_window)
            ).filter("_age = 1")
        rows = rows.drop("commit", "_age")
        if upserts and base_commits:
            base_rows = row_filter(self._unexpired(base_commits, active_commits)).drop(
                "commit"
            )
            rows = (anti_join or _null_safe_anti_join)(
                base_rows, rows, self._needed_key()
            ).unionByName(rows)
        if deletes:
            deleted_keys = self.spark.read.parquet(
                *(escape_glob(commit.path) for commit in deletes)
            )
            rows = _null_safe_anti_join(rows, deleted_keys, deleted_keys.columns)
        return rows

    def read_commit(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan(commits).drop("commit")

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return the given rows whose keys are not in the table.

        The merge hint prevents a broadcast join: millions of keys compress so well that Spark would
        mistake them for a small table.
        """
        return _null_safe_anti_join(rows, self.read().hint("merge"), self._needed_key())

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, "replace", label)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored copy."""
        self.replace(rows)
        return self._scan(self.commits()[-1:], rows.schema).drop("commit")

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows. The caller must ensure that their keys are new."""
        self._write(rows, "append", label)

    def append_new(self, rows: DataFrame) -> None:
        """Append only the rows whose keys are not in the table, so that reruns are idempotent."""
        self.append(self.without_stored(rows) if self.exists() else rows)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or update one row per key, without rewriting the other rows."""
        self._needed_key()
        self._write(rows, "upsert", label)

    def delete(self, rows: DataFrame, label: str | None = None) -> None:
        """Write tombstones for the keys of ``rows``. The keys stay deleted until the table is replaced."""
        self._write(rows.select(*self._needed_key()), "delete", label)

    def expire(self, cutoff_date: date, label: str | None = None) -> None:
        """Expire existing rows dated on or before ``cutoff_date``. This is a metadata-only commit."""
        if not self.dated_by:
            raise ValueError(f"{self.path} needs a date column to expire rows")
        self._write(
            self._scan([]), f"expire_{cutoff_date.isoformat().replace('-', '')}", label
        )

    def merge_changes(self, beyond: int = COMPACT_BEYOND) -> None:
        """Compact unmerged appends and upserts separately, when there are more than ``beyond`` of that kind.

        The base replace commit and earlier merges are not rewritten, so each row is merged only once.
        """
        active_commits = _get_active_commits(self.commits())
        expiries = [commit for commit in active_commits if commit.kind == "expire"]
        for kind in ("append", "upsert"):
            unmerged = [
                commit
                for commit in active_commits
                if commit.kind == kind and not commit.is_merge
            ]
            if len(unmerged) > beyond:
                merged_rows = self.read(commits=sorted(unmerged + expiries)).hint(
                    "rebalance", *self.partition_by
                )
                self._write(merged_rows, f"{kind}_{unmerged[0].number}", None)

    def compact(self, beyond: int = COMPACT_BEYOND) -> None:
        """Rewrite the table as a single commit if it has more than ``beyond`` active commits."""
        if len(_get_active_commits(self.commits())) > beyond:
            self.replace(self.read().hint("rebalance", *self.partition_by))

    def unused_folders(self) -> list[str]:
        """List superseded and aborted commit folders. Deleting a folder also loses its label; see ``unused_files``."""
        active_commits = _get_active_commits(self.commits())
        latest_number = active_commits[-1].number if active_commits else 0
        older_commits = [
            commit for commit in self._list("commit=*") if commit.number < latest_number
        ]
        return [commit.path for commit in older_commits if commit not in active_commits]

    def unused_files(self) -> list[str]:
        """List the data files in ``unused_folders``. Deleting only these frees the space and preserves all labels.

        A retention policy may delete them once active readers and downstream summaries no longer need them.
        """
        patterns = [
            f"{escape_glob(folder)}/{'*/' * len(self.partition_by)}part-*"
            for folder in self.unused_folders()
        ]
        return [
            path
            for pattern in patterns
            for path in list_matching_paths(self.spark, pattern)
        ]

    def _needed_key(self) -> list[str]:
        if not self.key:
            raise ValueError(f"{self.path} needs a key to tell its rows apart")
        return self.key

    def _list(self, glob: str) -> list[Commit]:
        paths = list_matching_paths(self.spark, f"{escape_glob(self.path)}/{glob}")
        parsed_paths = sorted(
            match.groups() for match in map(_COMMIT_FOLDER_RE.search, paths) if match
        )
        return [
            Commit(
                int(number), kind, reach and int(reach), label, f"{self.path}/{folder}"
            )
            for folder, number, kind, reach, label in parsed_paths
        ]

    def _scan(
        self, commits: Sequence[Commit], fallback_schema: StructType | None = None
    ) -> DataFrame:
        """Scan the given commits, exposing each row's commit folder as the ``commit`` partition column."""
        schema = self.schema or fallback_schema
        schema = schema and build_schema(schema, commit=TEXT)
        if not commits:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in schema
            ]
            return self.spark.range(0, numPartitions=1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        with unless_set(
            self.spark, _PARTITION_DISCOVERY_SETTINGS if self.partition_by else {}
        ):
            return reader.parquet(*(escape_glob(commit.path) for commit in commits))

    def _unexpired(
        self, commits: list[Commit], active_commits: list[Commit]
    ) -> DataFrame:
        """Like ``_scan``, but exclude rows expired by a later commit. The filter is pushed down to Parquet."""
        expiries = [commit for commit in active_commits if commit.kind == "expire"]
        if not (commits and expiries):
            return self._scan(commits)
        if not self.dated_by:
            raise ValueError(
                f"{self.path} has expired rows, and needs its date column to be read"
            )

        def get_expiry_cutoff(commit: Commit) -> int:
            return max(
                (expiry.reach for expiry in expiries if expiry.number > commit.number),
                default=0,
            )

        date_col, dfs = col(self.dated_by), []
        for cutoff, commit_group in groupby(commits, get_expiry_cutoff):
            rows = self._scan(list(commit_group))
            if cutoff:
                rows = rows.filter(
                    date_col.isNull()
                    | (date_col > datetime.strptime(f"{cutoff:08d}", "%Y%m%d").date())
                )
            dfs.append(rows)
        return reduce(DataFrame.unionByName, dfs)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if label is not None:
            if not re.fullmatch(_LABEL_PATTERN, label):
                raise ValueError(
                    f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
                )
            if self.has_label(label):
                return
        if self.schema is not None and kind != "delete":
            rows = rows.select(*self.schema.fieldNames()).to(self.schema)
        next_number = (
            max((commit.number for commit in self._list("commit=*")), default=0) + 1
        )
        folder = f"{self.path}/commit={next_number:08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        options = self.options | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        rows.write.options(**options).partitionBy(
            [] if kind == "delete" else self.partition_by
        ).parquet(folder)
        for listener in commit_listeners:
            listener(self)


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a replace or a merge."""
    active = []
    for commit in commits:
        if commit.kind == "replace":
            active = []
        elif commit.is_merge:
            active = [
                older
                for older in active
                if older.kind != commit.kind or older.number < commit.reach
            ]
        active.append(commit)
    return active


def _null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    other_keys = other.select(*(col(name).alias(f"_stored_{name}") for name in key))
    return rows.join(
        other_keys,
        [col(name).eqNullSafe(col(f"_stored_{name}")) for name in key],
        "left_anti",
    )
