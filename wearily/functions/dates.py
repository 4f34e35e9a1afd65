"""Date and time expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date-only string resolves to midnight."""
    return F.lit(text).cast("timestamp_ntz")


def week_start(timestamp: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ value to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def received_between(
    start: str | None, end: str | None, column: str = "received_at"
) -> Column:
    """Build a predicate for arrival times in ``[start, end)``. None leaves that side unbounded."""
    at_or_after_start = (
        F.lit(True) if start is None else F.col(column) >= timestamp_ntz_literal(start)
    )
    before_end = (
        F.lit(True) if end is None else F.col(column) < timestamp_ntz_literal(end)
    )
    return at_or_after_start & before_end


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, rounded down."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")
