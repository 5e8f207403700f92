"""Builders for small test datasets. All people, logins and marks are synthetic."""

import os
import random
import time
from collections.abc import Sequence
from datetime import date, datetime
from itertools import product, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gradeloom.sources.schemas import TABLES

HUGE_ID = 2**53 + 1


def build_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted trailing columns with null."""
    schema = to_arrow_schema(TABLES[name].schema)
    return pa.Table.from_pylist(
        [dict(zip_longest(schema.names, row)) for row in rows], schema
    )


def add_file(folder: Path | str, name: str, rows: Sequence[Sequence]) -> None:
    """Add a Parquet file to a table, with an increasing modification time so that streams read files in order."""
    table_folder = Path(folder, f"{name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    temp_path = table_folder / "_arriving"
    pq.write_table(build_arrow_table(name, rows), temp_path)
    os.utime(temp_path, (time.time() + part_number,) * 2)
    temp_path.rename(table_folder / f"part-{part_number:03d}.parquet")


def write_records(folder: Path | str, **tables: Sequence[Sequence]) -> str:
    """Write the given rows to a records folder and return its path. Unspecified tables are written empty."""
    for name in TABLES:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def generate_edge_case_records(seed: int) -> dict[str, list[tuple]]:
    """Generate records that satisfy their primary keys but violate every other constraint.

    Values are drawn from pools of edge cases small enough to cause collisions: nulls, orphaned foreign keys, negative
    and 64-bit ids, extreme marks, boundary dates, and strings that differ only in case, whitespace or Unicode form.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_ids(count: int) -> list[int]:
        return [-3, 0, *rng.sample(range(3, 5 * count), count - 3), HUGE_ID]

    def random_fk(parent_ids: Sequence[int]) -> int | None:
        return (
            choice([None, HUGE_ID - 1, 999_999])
            if rng.random() < 0.12
            else choice(parent_ids)
        )

    def random_mark() -> int | None:
        if rng.random() < 0.25:
            return choice([None, None, None, -1, 101, 0, 100, 2, 82, 39, 40, 50, 65])
        return rng.randint(20, 100)

    def random_date() -> date | None:
        month_day = choice([(1, 1), (6, 30), (7, 1), (12, 31)])
        return (
            None
            if rng.random() < 0.1
            else date(choice([2020, 2021, 2023, 2024, 2025]), *month_day)
        )

    def random_timestamp() -> datetime | None:
        day = random_date()
        return day and datetime(
            day.year, day.month, day.day, *choice([(0, 0, 0, 0), (23, 59, 59, 999_999)])
        )

    def random_text(word: str, max_length: int) -> str | None:
        variants = [
            word,
            word,
            word.upper(),
            word + " ",
            "",
            None,
            word + "ç",
            word + "ç",
        ]
        return choice(
            [
                *variants,
                "\U0001d400" * max_length,
                "Ａ" * (max_length + 1),
                f"{word}{rng.randint(1, 6)}",
            ]
        )

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rng.choices(rows, k=20), len(rows) + 20)

    department_ids = random_ids(6)
    student_ids = [*random_ids(30), 5000, 5001]
    course_ids = [*random_ids(9), 1, 2]
    teacher_ids = random_ids(5)
    coursework_ids = random_ids(24)
    grade_ids = random_ids(200)
    user_names = ["ada", "Ada", "ada ", "ece", "can", "efe", "u" * 51, None]
    roles = ["student", "teacher", "teacher", "department_head", "Teacher", None]
    coursework_kinds = ["assignment", "quiz"]

    def random_student_course_key() -> tuple:
        return random_fk(student_ids[2:]), random_fk(course_ids[1:])

    return {
        "departments": [
            (key, random_text("Optics", 50), choice(["Arts", "arts", None]))
            for key in department_ids
        ],
        "students": [
            (
                key,
                random_text("Ay", 20),
                random_text("Ak", 20),
                random_fk(department_ids[1:4]),
                random_date(),
                choice([False, False, True, None]),
            )
            for key in student_ids
        ],
        "courses": [
            (key, random_text("Maps", 50), random_fk(department_ids))
            for key in course_ids
        ],
        "enrollments": [
            (key, *random_student_course_key(), random_date())
            for key in random_ids(330)
        ],
        "grades": [
            *(
                (
                    key,
                    *random_student_course_key(),
                    random_mark(),
                    random_mark(),
                    random_date(),
                )
                for key in grade_ids
            ),
            (1, 5001, 2, 2**31 - 1, 2**31 - 1, random_date()),
            (2, 0, 0, -7, 4, random_date()),
        ],
        "attendance": [
            (
                *key,
                *choice(
                    [
                        (10, 7),
                        (10, 8),
                        (20, 14),
                        (14, 14),
                        (0, 0),
                        (None, 3),
                        (9, None),
                        (5, 6),
                        (8, 1),
                        (-4, 2),
                    ]
                ),
            )
            for key in rng.sample(
                list(product([*student_ids, 999_999], [*course_ids, 999_999])), 250
            )
        ],
        "coursework": [
            (
                key,
                choice(coursework_kinds),
                random_fk(course_ids[:6]),
                random_text("Essay", 50),
                random_date(),
                choice([None, 0, 0, 10, 35]),
            )
            for key in coursework_ids
        ],
        "coursework_scores": [
            (*key, choice(coursework_kinds), random_mark())
            for key in rng.sample(
                list(product([*student_ids, 999_999], [*coursework_ids, 999_999])), 350
            )
        ],
        "logins": [
            (
                key,
                choice(user_names),
                random_fk(student_ids),
                random_fk(teacher_ids),
                random_fk(department_ids),
            )
            + (
                choice(
                    [None, [], *(rng.choices(roles, k=count) for count in (1, 2, 3, 5))]
                ),
            )
            for key in random_ids(20)
        ],
        "teacher_courses": rng.sample(
            list(product(teacher_ids, [*course_ids, 999_999])), 14
        ),
        "grade_submissions": shuffle_with_duplicates(
            [
                (
                    key,
                    random_fk(range(70)),
                    *random_student_course_key(),
                    random_mark(),
                    random_mark(),
                    choice(user_names),
                    random_timestamp(),
                )
                for key in random_ids(160)
            ]
        ),
        "grade_updates": shuffle_with_duplicates(
            [
                (
                    key,
                    random_fk([*grade_ids[:30], 1, 2, HUGE_ID + 1]),
                    choice([random_mark(), None]),
                    choice([random_mark(), None]),
                )
                + (
                    choice([*user_names, "nobody"]),
                    random_timestamp(),
                    choice([None, "typo"]),
                )
                for key in random_ids(160)
            ]
        ),
        "course_credits": [
            (key, choice([None, 0, 3, 5, 8])) for key in [*course_ids[2:], 999_999]
        ],
        "compulsory_courses": [
            (choice([1, 2, 3, 4, 9]), random_fk(course_ids[-3:])) for _ in range(9)
        ],
        "study_plans": [
            (key, random_fk([1, 2, 3, 4, 5]), choice([None, 0, 3, 8, 13]))
            for key in [*student_ids[3:], 999_999]
        ],
    }
