"""Schemas and constraints for the academic record tables.

Parquet does not enforce the constraints. They drive the integrity checks and the validated load.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

STUDENT_COURSE_KEY = ["student_id", "course_id"]
NAME_COLUMNS = ["first_name", "last_name"]


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the given columns, appending them to the fields of ``base`` if provided."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


@dataclass(frozen=True)
class UniqueTextConstraint:
    """A unique constraint on a text column, limited to rows that match the SQL predicate ``scope``."""

    column: str
    scope: str = "true"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        key: The primary key. In a feed, rows with the same key are redelivered duplicates.
        widths: The maximum string length per column, in code points.
        marks: Columns whose values must be within the marking scale.
        parents: Foreign keys, mapping each column to its parent table. The parent's key has the same name.
        unique_text: A unique constraint that is enforced on load.
        unique_pair: Whether each (student, course) pair should be unique. Retakes routinely violate
            this constraint, so it is reported and repaired on request, not enforced on load.
        run_time_defaults: Timestamp columns that default to the run time when a writer omits them.
        is_curriculum: Whether the table describes study plans. Such tables are optional and loaded as is.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    widths: Mapping[str, int] = field(default_factory=dict)
    marks: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    unique_text: UniqueTextConstraint | None = None
    unique_pair: bool = False
    run_time_defaults: tuple[str, ...] = ()
    is_feed: bool = False
    is_curriculum: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_STUDENT_COURSE_FOREIGN_KEYS = {"student_id": "students", "course_id": "courses"}

DEPARTMENTS = TableSpec(
    "departments",
    build_schema(dept_id=ID, dept_name=TEXT, faculty_name=TEXT),
    key=("dept_id",),
    widths={"dept_name": 50, "faculty_name": 50},
    unique_text=UniqueTextConstraint("dept_name"),
)
STUDENTS = TableSpec(
    "students",
    build_schema(
        student_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        dept_id=ID,
        registered_on=DATE,
        is_graduated=FLAG,
    ),
    key=("student_id",),
    widths={"first_name": 20, "last_name": 20},
    parents={"dept_id": "departments"},
)
COURSES = TableSpec(
    "courses",
    build_schema(course_id=ID, course_name=TEXT, dept_id=ID),
    key=("course_id",),
    widths={"course_name": 50},
    parents={"dept_id": "departments"},
)
ENROLLMENTS = TableSpec(
    "enrollments",
    build_schema(enrollment_id=ID, student_id=ID, course_id=ID, enrolled_on=DATE),
    key=("enrollment_id",),
    parents=_STUDENT_COURSE_FOREIGN_KEYS,
    unique_pair=True,
)
GRADES = TableSpec(
    "grades",
    build_schema(
        grade_id=ID,
        student_id=ID,
        course_id=ID,
        midterm=INT,
        final_exam=INT,
        graded_on=DATE,
    ),
    key=("grade_id",),
    marks=("midterm", "final_exam"),
    parents=_STUDENT_COURSE_FOREIGN_KEYS,
    unique_pair=True,
)
ATTENDANCE = TableSpec(
    "attendance",
    build_schema(student_id=ID, course_id=ID, total_sessions=INT, attended=INT),
    key=("student_id", "course_id"),
    parents=_STUDENT_COURSE_FOREIGN_KEYS,
)
COURSEWORK = TableSpec(
    "coursework",
    build_schema(
        work_id=ID, kind=TEXT, course_id=ID, title=TEXT, due_on=DATE, weight_pct=INT
    ),
    key=("work_id",),
    widths={"title": 50},
    parents={"course_id": "courses"},
    unique_text=UniqueTextConstraint("title", scope="kind = 'assignment'"),
)
COURSEWORK_SCORES = TableSpec(
    "coursework_scores",
    build_schema(student_id=ID, work_id=ID, kind=TEXT, score=INT),
    key=("student_id", "work_id"),
    marks=("score",),
    parents={"student_id": "students"},
)
LOGINS = TableSpec(
    "logins",
    build_schema(
        user_id=ID,
        user_name=TEXT,
        student_id=ID,
        teacher_id=ID,
        head_dept_id=ID,
        role_names=ArrayType(TEXT),
    ),
    key=("user_id",),
    widths={"user_name": 50},
    unique_text=UniqueTextConstraint("user_name"),
)
TEACHER_COURSES = TableSpec(
    "teacher_courses",
    build_schema(teacher_id=ID, course_id=ID),
    key=("teacher_id", "course_id"),
)
GRADE_SUBMISSIONS = TableSpec(
    "grade_submissions",
    build_schema(
        submission_id=ID,
        upload_id=ID,
        student_id=ID,
        course_id=ID,
        midterm=INT,
        final_exam=INT,
        submitted_by=TEXT,
        submitted_at=TIMESTAMP,
    ),
    key=("submission_id",),
    marks=("midterm", "final_exam"),
    run_time_defaults=("submitted_at",),
    is_feed=True,
)
GRADE_UPDATES = TableSpec(
    "grade_updates",
    build_schema(
        update_id=ID,
        grade_id=ID,
        midterm=INT,
        final_exam=INT,
        changed_by=TEXT,
        changed_at=TIMESTAMP,
        reason=TEXT,
    ),
    key=("update_id",),
    marks=("midterm", "final_exam"),
    run_time_defaults=("changed_at",),
    is_feed=True,
)
COURSE_CREDITS = TableSpec(
    "course_credits",
    build_schema(course_id=ID, credits=INT),
    key=("course_id",),
    is_curriculum=True,
)
COMPULSORY_COURSES = TableSpec(
    "compulsory_courses",
    build_schema(curriculum_id=ID, course_id=ID),
    key=(),
    is_curriculum=True,
)
STUDY_PLANS = TableSpec(
    "study_plans",
    build_schema(student_id=ID, curriculum_id=ID, required_credits=INT),
    key=("student_id",),
    is_curriculum=True,
)

TABLES = {
    spec.name: spec
    for spec in (
        DEPARTMENTS,
        STUDENTS,
        COURSES,
        ENROLLMENTS,
        GRADES,
        ATTENDANCE,
        COURSEWORK,
        COURSEWORK_SCORES,
        LOGINS,
        TEACHER_COURSES,
        GRADE_SUBMISSIONS,
        GRADE_UPDATES,
        COURSE_CREDITS,
        COMPULSORY_COURSES,
        STUDY_PLANS,
    )
}
