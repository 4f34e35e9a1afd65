"""Convert the activity feeds of decoded payloads to long-format tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import RATE_METRICS, RATE_AGGREGATIONS
from wearily.functions.columns import named_struct
from wearily.functions.parsing import read_number
from wearily.operators.payloads import may_have_extra_value_keys, value_keys
from wearily.operators.resample import fill_calendar, resample_daily, state_value
from wearily.operators.validation import accepted_payloads


def explode_activity_series(payloads: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode payloads into one row per activity sample: key, metric, seq, userid, ts and value."""
    samples = _explode_feeds(payloads, [*key, "userid"]).select(
        *key, "userid", "metric", F.posexplode("samples").alias("seq", "sample")
    )
    return samples.select(*key, "metric", "seq", "userid", "sample.ts", "sample.value")


def multi_value_features(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute daily features for accepted feeds whose samples have multiple value fields.

    Each field becomes a series that spans the feed's full date range and is named after the metric
    and the field's last dot-separated segment. Fields need not be declared, so the output is in
    long format: key, value_key, feature, day and value. Most messages have no such feed and are
    filtered out before parsing.
    """
    payloads = accepted_payloads(
        messages.where(may_have_extra_value_keys(F.col("body")))
    )
    feeds = _explode_feeds(payloads, key).withColumn(
        "value_keys", F.array_distinct(F.flatten(F.transform("samples", value_keys)))
    )
    series_key = [*key, "metric", "value_key"]
    readings = (
        feeds.where(F.array_size("value_keys") > 1)
        .withColumn(
            "ends", F.array(F.array_min("samples.ts"), F.array_max("samples.ts"))
        )
        .select(
            *key,
            "metric",
            F.inline(F.concat(_raw_values(), _calendar_boundary_readings())),
        )
        .where(F.col("ts").isNotNull())
        .withColumn("day", F.col("ts").cast("date"))
    )
    states = resample_daily(
        readings, series_key, (*RATE_AGGREGATIONS, "first"), tie_break="seq"
    )

    def feature(rule: str, suffix: str) -> Column:
        field = F.substring_index("value_key", ".", -1)
        name = F.concat("metric", F.lit("_"), field, F.lit(suffix))
        return named_struct(feature=name, value=state_value("value", rule))

    features = F.when(
        F.col("metric").isin(*RATE_METRICS),
        F.array(*(feature(r, f"_{r}") for r in RATE_AGGREGATIONS)),
    ).otherwise(F.array(feature("first", "")))
    days = fill_calendar(states, series_key).select("*", F.inline(features))
    return days.select(*key, "value_key", "feature", "day", "value")


def _explode_feeds(
    payloads: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    # The map is never empty, but a plain explode would add a filter that decodes it again.
    return payloads.select(
        *passthrough_columns, F.explode_outer("activity").alias("metric", "samples")
    )


def _raw_values() -> Column:
    def extract_readings(sample: Column, seq: Column) -> Column:
        def to_reading(key: Column) -> Column:
            value = read_number(sample["fields"][key])
            return named_struct(value_key=key, ts=sample["ts"], seq=seq, value=value)

        return F.transform(value_keys(sample), to_reading)

    return F.flatten(F.transform("samples", extract_readings))


def _calendar_boundary_readings() -> Column:
    """Build null readings that pad every series to its feed's first and last timestamps."""

    def readings_at(ts: Column) -> Column:
        null_value = F.lit(None).cast("double")
        return F.transform(
            "value_keys",
            lambda key: named_struct(
                value_key=key, ts=ts, seq=F.lit(0), value=null_value
            ),
        )

    return F.flatten(F.transform("ends", readings_at))
