"""Expressions on a window: an array of structs of ``day`` and ``values``, oldest day first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearily.statuses import INSUFFICIENT_DAYS, OK, STALE_WINDOW


def oldest_day(window: Column) -> Column:
    """Return the window's first day, or null if it is empty."""
    return F.get(window, 0)["day"]


def latest_day(window: Column) -> Column:
    """Return the window's last day, or null if it is empty."""
    return F.try_element_at(window, F.lit(-1))["day"]


def span_days(window: Column) -> Column:
    """Return the difference in days between the window's latest and oldest day."""
    return F.datediff(latest_day(window), oldest_day(window))


def day_count(window: Column) -> Column:
    """Return the number of days in the window, or 0 if it is null."""
    return F.coalesce(F.array_size(window), F.lit(0))


def window_status(
    window: Column, min_days: Column | int, max_staleness: Column | int
) -> Column:
    """Return a window's scoring status, based on its own days rather than the current date."""
    return (
        F.when(day_count(window) < min_days, INSUFFICIENT_DAYS)
        .when(span_days(window) > max_staleness, STALE_WINDOW)
        .otherwise(OK)
    )


def input_vector(window: Column) -> Column:
    """Flatten daily values into one array: with F features, feature f of day d is at d * F + f."""
    return F.flatten(window["values"])
