"""Absence rules over the ``attended`` and ``total_sessions`` columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

from gradeloom.functions.exact import safe_divide

# Maximum fraction of a course's sessions that a student may miss and still be graded.
ABSENCE_LIMIT = 0.30


def absence() -> Column:
    """Return the fraction of sessions missed, or null if either count is null or no sessions were held."""
    return 1.0 - safe_divide(col("attended"), col("total_sessions"))


def absence_pct() -> Column:
    """Return ``absence`` as a percentage."""
    return absence() * 100


def clamped_absence() -> Column:
    """Return ``absence`` clamped to [0, 1], so that invalid session counts don't distort models."""
    absence_rate = absence()
    is_defined = (col("total_sessions") > 0) & absence_rate.isNotNull()
    return when(is_defined, least(greatest(absence_rate, lit(0.0)), lit(1.0)))


def exceeds_absence_limit(
    limit: float = ABSENCE_LIMIT, *, exact: bool = False
) -> Column:
    """Return whether the absence rate exceeds ``limit``, or null if the rate is unknown.

    The registry compares doubles, where 1 - 7/10 is slightly greater than 0.30, so attending 7 of 10
    sessions exceeds the limit. ``exact=True`` uses exact arithmetic, which puts that case within the limit.
    """
    if not exact:
        return absence() > limit
    total_sessions = col("total_sessions").cast("long")
    missed = total_sessions - col("attended")
    allowed = total_sessions * lit(Decimal(str(limit)))
    return when(total_sessions > 0, missed > allowed).when(
        total_sessions < 0, missed < allowed
    )
