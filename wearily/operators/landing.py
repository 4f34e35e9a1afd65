"""Convert accepted payloads to records that match the feed table schemas.

A *feed day* is a row holding all of one payload's records for one feed and day. A resent day fully
replaces the previous version, so merges operate on these rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from wearily.catalog import ACTIVITY_FEEDS, HEART, PROFILE, SLEEP
from wearily.frames import union_by_name
from wearily.functions.arrays import array_sum, bind, sort_and_group
from wearily.functions.columns import built_once, named_struct
from wearily.functions.json_text import json_kind, string_value
from wearily.functions.parsing import read_day, read_number
from wearily.operators.payloads import heart_sample_times, sleep_measure
from wearily.sources.tables import SCHEMAS, Feeds

FEEDS_BY_TABLE = {
    "activity_samples": list(ACTIVITY_FEEDS),
    "wearer_profiles": [PROFILE],
    "heart_days": [HEART],
    "sleep_logs": [SLEEP],
}
SLEEP_STAGES = ("deep", "light", "rem", "wake")


@built_once
def feed_days() -> Column:
    """Group a decoded payload's dated records into structs of feed, day and ``records``."""
    feed_records = [
        *(_activity_records(metric) for metric in ACTIVITY_FEEDS.values()),
        F.array(_profile_record()),
        F.transform("heart", _heart_record),
        F.transform("sleep", _sleep_record),
    ]

    def group_by_day(feed: Column, records: Column) -> Column:
        day_groups = sort_and_group(
            F.filter(records, lambda record: record["day"].isNotNull()), "day"
        )
        return F.transform(
            day_groups,
            lambda group: named_struct(feed=feed, day=group[0]["day"], records=group),
        )

    feed_names = [
        feed for table_feeds in FEEDS_BY_TABLE.values() for feed in table_feeds
    ]
    return F.flatten(
        F.zip_with(F.lit(feed_names), F.array(*feed_records), group_by_day)
    )


def build_feed_table(days: DataFrame, table: str) -> DataFrame:
    """Build a feed table from feed days, with unique IDs that follow each payload's array order."""
    id_column, *columns = StructType.fromDDL(SCHEMAS[table]).names
    payload_key = ["message_id", "user_pos"]
    records = days.where(F.col("feed").isin(FEEDS_BY_TABLE[table])).select(
        "userid", "feed", "received_at", *payload_key, F.inline("records")
    )
    sorted_records = records.repartition(*payload_key).sortWithinPartitions(
        *payload_key, "feed", "seq"
    )
    with_ids = sorted_records.select(
        "*", f"{table}.*", F.monotonically_increasing_id().alias(id_column)
    )
    return with_ids.select(id_column, *columns)


def summarize_landed_feeds(feeds: Feeds) -> DataFrame:
    """Return the record count, latest arrival and main measure's sum per userid, feed and day."""

    def normalize_feed(
        table: DataFrame, feed: Column, day: Column, value: Column
    ) -> DataFrame:
        columns = {"feed": feed, "day": day, "value": value.cast("double")}
        return table.withColumns(columns).select("userid", "received_at", *columns)

    day = read_day(F.col("date_time"))
    sleep_day = read_day(F.col("date_of_sleep"))
    feed_dfs = [
        normalize_feed(
            feeds.activity_samples, F.col("feed"), day, read_number(F.col("reading"))
        ),
        normalize_feed(
            feeds.heart_days,
            F.lit(HEART),
            day,
            array_sum(F.array_compact("dataset.bpm")),
        ),
        normalize_feed(
            feeds.sleep_logs, F.lit(SLEEP), sleep_day, F.col("minutes_asleep")
        ),
        normalize_feed(
            feeds.wearer_profiles,
            F.lit(PROFILE),
            F.to_date("received_at"),
            F.col("weight"),
        ),
    ]
    agg_exprs = [
        F.count("*").alias("n_records"),
        F.max("received_at").alias("received_at"),
        F.sum("value").alias("value_sum"),
    ]
    return union_by_name(feed_dfs).groupBy("userid", "feed", "day").agg(*agg_exprs)


def _feed_record(day: Column, seq: Column, table: str, **columns: Column) -> Column:
    """Build a record in the shared schema, nesting ``columns`` in a struct named after ``table``."""
    table_structs = dict.fromkeys(FEEDS_BY_TABLE, F.lit(None)) | {
        table: named_struct(**columns)
    }
    return named_struct(day=day, seq=seq, **table_structs)


def _activity_records(metric: str) -> Column:
    def build_record(sample: Column, seq: Column) -> Column:
        raw_fields = {
            "date_time": sample["fields"]["dateTime"],
            "reading": sample["fields"]["value"],
        }
        return _feed_record(
            sample["ts"].cast("date"), seq, "activity_samples", **raw_fields
        )

    return F.transform(F.col("activity")[metric], build_record)


def _profile_record() -> Column:
    fields = {
        name: F.col("profile")[name] for name in ("date_of_birth", "weight", "height")
    }
    gender = F.coalesce(
        string_value(F.col("payload")[PROFILE]["gender"]), "profile.gender"
    )
    return _feed_record(
        F.to_date("received_at"), F.lit(0), "wearer_profiles", gender=gender, **fields
    )


def _heart_record(entry: Column, seq: Column) -> Column:
    def build_sample(clock: Column, bpm: Column) -> Column:
        return named_struct(clock=clock, bpm=_exact_int_or_null(bpm))

    return _feed_record(
        entry["day"],
        seq,
        "heart_days",
        date_time=entry["day_text"],
        resting_heart_rate=_exact_int_or_null(entry["resting"]),
        dataset=F.zip_with(
            heart_sample_times(F.col("payload")[HEART][seq]), entry["bpm"], build_sample
        ),
    )


def _sleep_record(log: Column, seq: Column) -> Column:
    def extract_int(*path: str) -> Column:
        return _exact_int_or_null(sleep_measure(log, path, DoubleType()))

    def extract_totals(*path: str) -> Column:
        return named_struct(
            episodes=extract_int(*path, "count"), minutes=extract_int(*path, "minutes")
        )

    def parse_stage(raw_stage: Column) -> Column:
        return named_struct(
            stage=raw_stage["level"],
            secs=_exact_int_or_null(read_number(raw_stage["seconds"])),
        )

    main_sleep_flag = log["fields"]["isMainSleep"]
    levels = log["fields"]["levels"]
    raw_stages = F.try_variant_get(
        levels, "$.data", "array<struct<level: string, seconds: string>>"
    )
    summary = named_struct(
        **{stage: extract_totals("levels", "summary", stage) for stage in SLEEP_STAGES}
    )
    return _feed_record(
        log["day"],
        seq,
        "sleep_logs",
        date_of_sleep=log["fields"]["dateOfSleep"].try_cast("string"),
        is_main_sleep=F.when(json_kind(main_sleep_flag) == "boolean", log["is_main"]),
        minutes_asleep=extract_int("minutesAsleep"),
        efficiency=extract_int("efficiency"),
        levels=named_struct(
            summary=summary, stages=F.transform(raw_stages, parse_stage)
        ),
    )


def _exact_int_or_null(number: Column) -> Column:
    """Cast ``number`` to int if the cast is lossless, otherwise return null."""
    return bind(
        number, lambda value: F.when(value == F.rint(value), value.try_cast("int"))
    )
