"""Bitmap ledger of processed samples for deduplication, using one bit per sample.

Duplicates can arrive arbitrarily late, so IDs never expire. Each ledger row stores 64 consecutive
IDs for one week as a bitmask. Duplicates have the same day, so a week's ledger is never read or
written again unless more samples arrive for that week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.functions.dates import week_start

_KEY = ["week", "word"]


def build_ledger_entries(samples: DataFrame) -> DataFrame:
    """Build one unaggregated ledger row per sample from its sample_id and day."""
    return _with_bitmap_position(samples).select(*_KEY, F.col("bit").alias("mask"))


def combine_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger entries into one row per week and word with a bitwise OR of their masks."""
    return entries.groupBy(*_KEY).agg(F.bit_or("mask").alias("mask"))


def filter_new_samples(samples: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the samples that are not yet in the ledger.

    ``samples`` must already be deduplicated, so each join key has at most 64 samples.
    """
    joined = _with_bitmap_position(samples).join(ledger, _KEY, "left")
    return joined.where("coalesce(mask & bit, 0) = 0").select(*samples.columns)


def _with_bitmap_position(samples: DataFrame) -> DataFrame:
    return samples.withColumns(
        {
            "week": week_start(F.col("day")),
            "word": F.shiftright("sample_id", 6),
            "bit": F.expr("shiftleft(1L, int(sample_id & 63))"),
        }
    )
