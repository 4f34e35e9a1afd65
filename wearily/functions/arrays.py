"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    # Unlike transform, zip_with doesn't make a deep copy of its result.
    return F.zip_with(F.array(value), F.array(), lambda bound, _: func(bound))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array of non-null values, or null if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.when(F.array_size(values) > 0, total)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an integer array, seeded with 0, in log2(n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial_values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(initial_values))) - 1)
        return F.aggregate(levels, initial_values.cast("array<int>"), scan_step)

    return bind(values, scan)


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` items, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(items), 1, count))


def duplicate_items(items: Column) -> Column:
    """Return the non-null duplicates, with one entry for each occurrence after the first."""
    return bind(
        F.sort_array(items),
        lambda ordered: F.filter(
            ordered, lambda item, i: item == F.get(ordered, i - 1)
        ),
    )


def sort_and_group(records: Column, field: str) -> Column:
    """Sort structs and group them into subarrays by ``field``, which must be their first field."""

    def group_sorted(ordered: Column) -> Column:
        def get_group_end(record: Column, i: Column) -> Column:
            return F.when(
                ~record[field].eqNullSafe(F.get(ordered, i + 1)[field]), i + 1
            )

        def split_at(end_offsets: Column) -> Column:
            def slice_group(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(end_offsets, i - 1), F.lit(0))
                return F.slice(ordered, start + 1, end - start)

            return F.transform(end_offsets, slice_group)

        return bind(F.array_compact(F.transform(ordered, get_group_end)), split_at)

    return bind(F.sort_array(records), group_sorted)
