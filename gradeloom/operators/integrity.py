"""Constraint checks for any table. Each returns the violations, so an empty result means the check passed.

As in SQL, nulls pass range, length and foreign key checks. Uniqueness checks treat nulls as equal
to each other.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from gradeloom.functions.scoring import MAX_MARK, MIN_MARK, any_out_of_range
from gradeloom.operators.joins import all_not_null, lookup_join, union_all, unmatched
from gradeloom.operators.salting import salted_join
from gradeloom.sources.folders import staged
from gradeloom.sources.schemas import STUDENT_COURSE_KEY, TableSpec

LOADED = "LOADED"

# Limit by row count: Spark's broadcast threshold uses compressed size, and id tables are many times larger in memory.
MAX_BROADCAST_IDS = 500_000


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _build_length_checks(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    return {
        column: length(column) > max_length
        for column, max_length in max_lengths.items()
    }


def _find_cell_violations(
    df: DataFrame,
    id_columns: Sequence[str],
    conditions: Mapping[str, Column],
    details: Mapping[str, list[Column]],
) -> DataFrame:
    """Return one row for each cell that meets its column's violation condition, using a single scan."""
    violation_structs = [
        when(condition, struct(lit(column).alias("column_name"), *details[column]))
        for column, condition in conditions.items()
    ]
    invalid_rows = df.filter(_any_of(list(conditions.values())))
    return invalid_rows.select(
        *id_columns, inline(array_compact(array(*violation_structs)))
    )


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that contain a null (``NULL_KEY``) or are duplicated (``REPEATED``)."""
    problem = when(~all_not_null(key_columns), "NULL_KEY").when(
        col("row_count") > 1, "REPEATED"
    )
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("row_count"))
    return key_counts.select(
        *key_columns, problem.alias("problem"), "row_count"
    ).filter(col("problem").isNotNull())


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return duplicated values with their ``row_count`` and smallest id, ``first_id``."""
    value_counts = df.groupBy(*columns).agg(
        count("*").alias("row_count"), F.min(id_column).alias("first_id")
    )
    return value_counts.filter(col("row_count") > 1)


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the rows to drop when deduplicating on ``columns``; ``kept_id`` is the smallest id, which is retained."""
    kept_ids = find_duplicate_values(df, columns, id_column).select(
        *columns, col("first_id").alias("kept_id")
    )
    duplicates = lookup_join(df, kept_ids, columns, "inner", nulls_match=True)
    return duplicates.filter(col(id_column) != col("kept_id"))


def find_orphans(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows of ``child`` whose foreign key has no match in ``parent``."""
    parent_keys = parent.select(*(parent_columns or columns)).toDF(*columns)
    return unmatched(child.filter(all_not_null(columns)), parent_keys, columns)


def find_unenrolled_grades(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``orphans`` for the two largest tables: grades whose student was never enrolled in the course."""
    enrolled_pairs = enrollments.select(*STUDENT_COURSE_KEY).distinct()
    return salted_join(
        grades.filter(all_not_null(STUDENT_COURSE_KEY)),
        enrolled_pairs,
        STUDENT_COURSE_KEY,
        "left_anti",
        "grade_id",
    )


def find_range_violations(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    low: int = MIN_MARK,
    high: int = MAX_MARK,
) -> DataFrame:
    """Return ``id_columns``, ``column_name`` and ``value`` for each value outside the inclusive range."""
    conditions = {column: ~col(column).between(low, high) for column in columns}
    return _find_cell_violations(
        df,
        id_columns,
        conditions,
        {column: [col(column).alias("value")] for column in columns},
    )


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns``, ``column_name``, ``text_length`` and ``max_length`` for each string that is too long."""
    details = {
        column: [
            length(column).alias("text_length"),
            lit(max_length).alias("max_length"),
        ]
        for column, max_length in max_lengths.items()
    }
    return _find_cell_violations(
        df, id_columns, _build_length_checks(max_lengths), details
    )


def with_load_outcome(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    existing: DataFrame,
) -> DataFrame:
    """Add ``outcome``: ``TOO_LONG``, ``OUT_OF_RANGE``, ``ORPHAN`` or ``DUPLICATE``, else ``LOADED``.

    Outcomes take precedence in that order. ``parents`` maps table names to their loaded rows, so a
    rejection cascades to child rows. ``existing`` holds this table's rows from earlier loads.

    The foreign key check joins ``df`` only to the missing parent ids, which are staged first. As long
    as there are few of them, the check does not shuffle ``df``. Parent tables are never broadcast.
    """
    missing_ids_by_column = {
        column: _find_missing_parent_ids(df, parents[table], column)
        for column, table in spec.parents.items()
    }
    orphan_conditions = []
    for column, missing_ids in missing_ids_by_column.items():
        df = df.join(
            missing_ids.withColumn(f"_unknown_{column}", lit(True)), column, "left"
        )
        orphan_conditions.append(col(f"_unknown_{column}").isNotNull())
    outcome = (
        when(_any_of(list(_build_length_checks(spec.widths).values())), "TOO_LONG")
        .when(any_out_of_range(*spec.marks), "OUT_OF_RANGE")
        .when(_any_of(orphan_conditions), "ORPHAN")
        .otherwise(LOADED)
    )
    validated = df.select(*spec.columns, outcome.alias("outcome"))
    return (
        _flag_duplicates(validated, spec, existing) if spec.unique_text else validated
    )


def _find_missing_parent_ids(
    child: DataFrame, parent: DataFrame, column: str
) -> DataFrame:
    """Return distinct ids in ``child`` that are missing from ``parent``. Only a small result may be broadcast."""
    # Unlike an anti-join, groupBy partially aggregates a hot key's rows before the shuffle.
    all_ids = union_all(
        [
            child.select(column).dropna(),
            parent.select(column, lit(True).alias("_known")),
        ]
    )
    missing_ids = staged(
        all_ids.groupBy(column)
        .agg(count("_known").alias("_known"))
        .filter("_known = 0")
        .select(column)
    )
    return (
        missing_ids
        if missing_ids.count() <= MAX_BROADCAST_IDS
        else missing_ids.hint("merge")
    )


def _flag_duplicates(
    validated: DataFrame, spec: TableSpec, existing: DataFrame
) -> DataFrame:
    """Flag duplicates in the unique text column, keeping the existing row, or else the valid row with the lowest id."""
    unique_column = spec.unique_text.column
    in_scope = expr(spec.unique_text.scope)
    (id_column,) = spec.key
    is_candidate = in_scope & (col("outcome") == LOADED)
    candidates = union_all(
        [
            existing.filter(in_scope).select(
                unique_column, col(id_column).alias("_loaded_id")
            ),
            validated.filter(is_candidate).select(
                unique_column, col(id_column).alias("_new_id")
            ),
        ]
    )
    kept_ids = candidates.groupBy(unique_column).agg(
        coalesce(F.min("_loaded_id"), F.min("_new_id")).alias("_owner")
    )
    outcome = when(
        is_candidate & (col(id_column) != col("_owner")), "DUPLICATE"
    ).otherwise(col("outcome"))
    joined = lookup_join(
        validated, kept_ids.hint("merge"), [unique_column], nulls_match=True
    )
    return joined.withColumn("outcome", outcome).drop("_owner")
