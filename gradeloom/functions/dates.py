"""Date helpers. None of them read the system clock; jobs take their run date as a parameter."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, concat, lit, month, when, year


def grade_year() -> Column:
    """Return the calendar year of ``graded_on``."""
    return year("graded_on").alias("grade_year")


def grade_term() -> Column:
    """Return the term of ``graded_on``, e.g. ``2025-1`` for January-June and ``2025-2`` for July-December."""
    term_suffix = when(month("graded_on") <= 6, "-1").otherwise("-2")
    return concat(year("graded_on").cast("string"), term_suffix).alias("term")


def years_before(day: date, years: int) -> Column:
    """Subtract ``years`` from ``day``. February 29 maps to February 28 in non-leap years."""
    return add_months(lit(day), -12 * years)


def to_timestamp_ntz(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
