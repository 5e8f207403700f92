"""Expose the records and the named reports through Spark SQL.

Views, table functions and file-backed input tables are registered as SQL text, which Spark re-resolves for
each query. A table written by jobs has no single path to reference, so its view is recreated after each
write from this application. To see writes from another application, register it again.
The ``.sql`` files in this package hold the definitions, templated with constants from ``functions.scoring``.
"""

from collections.abc import Callable, Iterable
from functools import partial
from importlib.resources import files
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_user

from gradeloom.functions import scoring
from gradeloom.session import run_in_dependency_order
from gradeloom.sources.folders import escape_glob, qualify_path
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADES, TABLES
from gradeloom.sources.stored import StoredTable, commit_listeners
from gradeloom.sources.stored_grades import LIVE_GRADES

ROLE_VIEWS = ("own_grades", "teacher_gradebook", "department_roster")
_POLICY_TABLES = ("logins", "students", "teacher_courses", "grades")

# Maps each view or table function to its direct dependencies.
DEFINITION_DEPENDENCIES = {
    "scored_grades": ("grades",),
    "enrolled_student_averages": ("students", "enrollments", "scored_grades"),
    "own_grades": ("logins", "students", "courses", "scored_grades"),
    "teacher_gradebook": ("teacher_courses", "students", "courses", "scored_grades"),
    "department_roster": ("departments", "students", "courses", "scored_grades"),
    "grades_by_user_name": ("logins", "students", "teacher_courses", "scored_grades"),
    "visible_grades": ("grades_by_user_name",),
    "department_achievers": ("departments", "students", "scored_grades"),
    "graded_transcript": ("students", "courses", "scored_grades"),
}

# Values for the SQL template placeholders. The role policy's tables are placeholders too, so that they can
# be passed as DataFrames in a session that must not expose those tables by name.
_SQL_TEMPLATE_PARAMS = {
    "midterm_weight": scoring.EXAM_WEIGHTS[0],
    "final_weight": scoring.EXAM_WEIGHTS[1],
    "pass_mark": scoring.PASS_MARK,
    "final_floor": scoring.MIN_FINAL_EXAM_MARK,
    **{name: name for name in _POLICY_TABLES},
    "grades": "(SELECT * EXCEPT (tenths) FROM scored_grades)",
}

# Per session and view: the stored table paths it reads now or may read later, and a callback to recreate it.
_view_subscriptions: WeakKeyDictionary[
    SparkSession, dict[str, tuple[set[str], Callable]]
] = WeakKeyDictionary()
_view_subscriptions_lock = RLock()


def register(
    records: Records, names: Iterable[str] | None = None, *, stored: bool = False
) -> None:
    """Register the named tables, views and functions in the session, along with their dependencies.

    Without ``names``, register everything whose source tables exist in the folder. With ``stored``, the
    reports use the scores persisted at ingestion instead of recomputing them from the marks.
    """
    if names is None:
        missing_tables = {table for table in TABLES if not records.has(table)}
        names = [
            name
            for name in (*TABLES, *DEFINITION_DEPENDENCIES)
            if not _resolve_dependencies(name) & missing_tables
        ]

    def register_one(name: str) -> None:
        if name in TABLES:
            _register_refreshing_records_view(
                records, name, [name], partial(_register_table, name)
            )
        elif stored and name == "scored_grades":
            _register_refreshing_records_view(
                records, name, [GRADES.name], _register_stored_scores
            )
        else:
            _register_refreshing_view(
                records.spark, name, [], partial(_register_definition, name)
            )

    dependency_graph = {
        dep: DEFINITION_DEPENDENCIES.get(dep, ())
        for name in names
        for dep in _resolve_dependencies(name)
    }
    run_in_dependency_order(records.spark, register_one, dependency_graph)


def register_reports(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Register each published report as a temporary view of the same name."""

    def register_report(name: str, session: SparkSession) -> None:
        StoredTable(session, f"{folder}/{name}").read().createOrReplaceTempView(name)

    for name in names:
        _register_refreshing_view(
            spark, name, [f"{folder}/{name}"], partial(register_report, name)
        )


def grades_by_user_name(
    records: Records, logins: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Apply the role policy: return one row per user name in ``logins`` and grade visible to any of its logins."""
    tables = {"students": records.students, "teacher_courses": records.teacher_courses}
    query = _read_sql_definition("grades_by_user_name").partition(" AS\n")[2]
    return records.spark.sql(
        query, logins=logins, grades=records.read_grades(stored=stored), **tables
    )


def create_restricted_session(
    records: Records, user_name: str | None = None, *, stored: bool = False
) -> SparkSession:
    """Create a session whose only view is ``visible_grades``: the grades its user may see under the role policy.

    The session has no tables registered and cannot query files by path. The view refreshes after job writes;
    after new input files arrive, run ``REFRESH TABLE visible_grades``. This keeps well-intentioned queries within
    the policy, but only file permissions can enforce it against users who may run arbitrary statements.

    Args:
        user_name: The user on whose behalf a trusted service opens the session. Defaults to ``current_user()``.
    """
    session = records.spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", False)

    def register_view(current_records: Records) -> None:
        logins = current_records.logins.filter(
            col("user_name") == (current_user() if user_name is None else user_name)
        )
        grades_by_user_name(current_records, logins, stored=stored).drop(
            "user_name"
        ).createOrReplaceTempView("visible_grades")

    session_records = Records(session, records.folder, records.store_dir)
    _register_refreshing_records_view(
        session_records, "visible_grades", _POLICY_TABLES, register_view
    )
    return session


def _resolve_dependencies(name: str) -> set[str]:
    return {name}.union(
        *map(_resolve_dependencies, DEFINITION_DEPENDENCIES.get(name, ()))
    )


def _read_sql_definition(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _register_definition(name: str, session: SparkSession) -> None:
    session.sql(_read_sql_definition(name).format(**_SQL_TEMPLATE_PARAMS))


def _register_table(name: str, records: Records) -> None:
    if records.written(name):
        records.table(name).createOrReplaceTempView(name)
    else:
        columns = ", ".join(
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in TABLES[name].schema
        )
        path = escape_glob(records.parquet_path(name)).replace("`", "``")
        records.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}`"
        )


def _register_stored_scores(records: Records) -> None:
    if records.store:
        grades = records.read_grades(stored=True)
        tenths = scoring.stored_score_tenths().alias("tenths")
        grades.select(
            *GRADES.columns, tenths, *scoring.SCORE_COLUMNS
        ).createOrReplaceTempView("scored_grades")
    else:
        _register_definition("scored_grades", records.spark)


def _register_refreshing_records_view(
    records: Records,
    view_name: str,
    tables: Iterable[str],
    create_view: Callable[[Records], None],
) -> None:
    folder = records.folder
    store_dir = records.store_dir
    paths = [f"{folder}/{name}" for name in tables]
    if GRADES.name in tables:
        paths += [
            f"{base_dir}/{LIVE_GRADES}" for base_dir in (folder, store_dir) if base_dir
        ]
    _register_refreshing_view(
        records.spark,
        view_name,
        paths,
        lambda session: create_view(Records(session, folder, store_dir)),
    )


def _register_refreshing_view(
    session: SparkSession,
    view_name: str,
    paths: Iterable[str],
    create_view: Callable[[SparkSession], None],
) -> None:
    """Create a view and recreate it after every commit to one of the stored tables at ``paths``."""
    create_view(session)
    with _view_subscriptions_lock:
        _view_subscriptions.setdefault(session, {})[view_name] = {
            qualify_path(session, path) for path in paths
        }, create_view


def _refresh_views_on_commit(table: StoredTable) -> None:
    with _view_subscriptions_lock:
        sessions = [
            session
            for session in _view_subscriptions
            if session.sparkContext is table.spark.sparkContext
        ]
        committed_path = sessions and qualify_path(table.spark, table.path)
        for session in sessions:
            for paths, create_view in _view_subscriptions[session].values():
                if committed_path in paths:
                    create_view(session)


commit_listeners.append(_refresh_views_on_commit)
