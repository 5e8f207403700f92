"""String formatting of names, marks and grades for reports and logs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, replace

# Shown on transcripts in place of a null mark.
MISSING_MARK_PLACEHOLDER = "-"

# Turkish audit log labels for the midterm, final and average.
AUDIT_LABELS = ("Vize: ", "- Final: ", "- Ortalama: ")


def full_name() -> Column:
    """Concatenate first and last name with a space. Returns null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def format_mark(mark: str) -> Column:
    """Format a mark for a transcript, using the placeholder for nulls."""
    return coalesce(col(mark).cast("string"), lit(MISSING_MARK_PLACEHOLDER))


def format_score(score: str) -> Column:
    """Format a score to one decimal place, dropping a trailing ``.0``: ``63.8``, ``86``."""
    tenths = F.round(col(score) * 10).cast("long")
    return replace((tenths * lit(Decimal("0.1"))).cast("string"), lit(".0"))


def format_audit_text(midterm: str, final_exam: str, average: str) -> Column:
    """Format a grade as a labelled audit log line. Returns null if any of the three values is null."""
    values = (
        col(midterm).cast("string"),
        col(final_exam).cast("string"),
        format_score(average),
    )
    return concat(
        *(concat(lit(label), value) for label, value in zip(AUDIT_LABELS, values))
    )
