"""Queries that transform the raw feeds into the daily feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.catalog import (
    DEFAULT_OPTIONS,
    PROFILE,
    PROFILE_FEATURES,
    RATE_METRICS,
    RATE_AGGREGATIONS,
    TOTAL_METRICS,
    FeatureOptions,
)
from wearily.functions import profile
from wearily.functions.dates import received_between
from wearily.functions.json_text import allow_duplicate_keys
from wearily.jobs.incremental import DailyRateStats
from wearily.operators import activity, heart, sleep
from wearily.operators.daily import History
from wearily.operators.profiles import current_profiles, get_latest_profiles
from wearily.operators.resample import (
    fill_calendar,
    resample_daily,
    state_value,
    value_columns,
)
from wearily.sources.folders import resolve_output_folder
from wearily.sources.stored import save_table
from wearily.sources.tables import Feeds, read_table, table_path

SERIES_KEY = ("userid", "metric")


def type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated activity samples with their parsed timestamp, value and error reason."""
    samples = read_table(spark, data_dir, "activity_samples")
    parsed_df = activity.parse_samples(samples).withColumn(
        "problem", activity.sample_error_reason()
    )
    series_df = parsed_df.select("sample_id", *SERIES_KEY, "ts", "value", "problem")
    return activity.deduplicate_rows(series_df, samples.count())


def resample_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wearer's daily maximum, minimum and mean of calories and distance."""
    samples = read_table(spark, data_dir, "activity_samples")
    daily_df = resample_daily(
        activity.deduplicate_samples(samples, RATE_METRICS),
        SERIES_KEY,
        RATE_AGGREGATIONS,
    )
    return daily_df.select(*SERIES_KEY, "day", *value_columns(*RATE_AGGREGATIONS))


def resample_daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's earliest value of steps and activity minutes, as the models expect.

    Deduplication is skipped because duplicates can't change which sample is first.
    """
    samples = read_table(spark, data_dir, "activity_samples")
    daily_df = resample_daily(
        activity.parse_dated_samples(samples, TOTAL_METRICS), SERIES_KEY, ["first"]
    )
    first_sample_id = F.col("value_first.tie_break").alias("sample_id")
    return daily_df.select(*SERIES_KEY, "day", "value_first.value", first_sample_id)


def resample_daily_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum steps and activity minutes per day, for devices that send increments."""
    samples = read_table(spark, data_dir, "activity_samples")
    deduplicated_df = activity.deduplicate_samples(samples, TOTAL_METRICS)
    daily_df = resample_daily(deduplicated_df, SERIES_KEY, ["count", "sum"])
    return daily_df.select(*SERIES_KEY, "day", *value_columns("sum"))


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day in each activity series' date range, with nulls in the gaps.

    The value is the daily mean for calories and distance, and the day's earliest value otherwise.
    """
    raw_df = read_table(spark, data_dir, "activity_samples")
    samples = activity.deduplicate_samples(raw_df, with_time=True)
    is_rate = F.col("metric").isin(*RATE_METRICS)
    value = F.when(is_rate, state_value("value", "mean")).otherwise(
        state_value("value", "first")
    )
    daily_df = resample_daily(samples, SERIES_KEY, ["mean", "first"]).select(
        *SERIES_KEY,
        "day",
        F.col("sample_count").alias("n_samples"),
        value.alias("value"),
    )
    return fill_calendar(daily_df, SERIES_KEY).fillna({"n_samples": 0})


def refresh_daily_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: str = "2024-03-15",
    output: str | None = None,
) -> DataFrame:
    """Store calories and distance statistics for samples received before ``cut``, then merge in
    the rest. merge_action records whether the incremental load kept, updated or inserted a row.
    """
    samples = read_table(spark, data_dir, "activity_samples")
    stats = DailyRateStats(spark, resolve_output_folder(spark, output))
    stats.add(samples.where(received_between(None, cut)), load_no=1)
    stats.add(samples.where(received_between(cut, None)), load_no=2)
    return stats.read(since_load=2)


def unnest_heart_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the intraday heart rate samples into a long table with full timestamps."""
    return heart.heart_samples(read_table(spark, data_dir, "heart_days"))


def heart_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wearer's daily minimum, maximum, mean and resting heart rate."""
    return heart.daily_heart_stats(read_table(spark, data_dir, "heart_days"))


def impute_resting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid heart entry's resting rate, flagged if imputed from its minimum rate."""
    entries = read_table(spark, data_dir, "heart_days")
    states = heart.heart_states(entries, ["resting_heart_rate", "resting_imputed"])
    return states.select("userid", "day", f"{heart.FIRST_ENTRY}.*").distinct()


def filter_main_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wearer's main sleep per day, with naps excluded and levels flattened.

    The schema is inferred from the table, so fields added by a new device also become columns.
    """
    return sleep.daily_main_sleep(
        spark.read.parquet(table_path(data_dir, "sleep_logs"))
    )


def profile_features(
    spark: SparkSession, data_dir: str, *, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return age, gender code, weight, height and BMI from each wearer's latest profile."""
    return current_profiles(read_table(spark, data_dir, "wearer_profiles"), options)


def profile_age(
    spark: SparkSession, data_dir: str, *, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each wearer's date of birth and the age derived from it."""
    latest_df = get_latest_profiles(read_table(spark, data_dir, "wearer_profiles"))
    dob = F.col("profile.date_of_birth")
    return latest_df.select(
        "userid", dob, profile.age(dob, options.age_year).alias("age")
    )


def profile_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wearer's raw gender and its code, with and without plain-text matching."""
    allow_duplicate_keys(spark)
    raw_gender = F.col("profile.gender")
    return get_latest_profiles(read_table(spark, data_dir, "wearer_profiles")).select(
        "userid",
        raw_gender.alias("gender_text"),
        profile.gender_code(raw_gender).alias("gender"),
        profile.gender_code(raw_gender, plain_words=True).alias(
            "gender_with_plain_words"
        ),
    )


def profile_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wearer's weight, height and body mass index."""
    return profile_features(spark, data_dir).select("userid", "weight", "height", "bmi")


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the daily values of all nine feeds to the date range of each wearer's calories feed."""
    names = [
        feature.name
        for feature in DEFAULT_OPTIONS.features()
        if feature.source != PROFILE
    ]
    return History.of(Feeds.read(spark, data_dir), names).daily()


def attach_profile(
    spark: SparkSession, data_dir: str, *, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Join the five profile features to every day in each wearer's date range."""
    return History.of(Feeds.read(spark, data_dir), PROFILE_FEATURES, options).daily()


def daily_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    options: FeatureOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Save and return the wide table of all features per wearer and day in their date range."""
    daily_df = History.of(Feeds.read(spark, data_dir), options=options).daily()
    return save_table(daily_df, resolve_output_folder(spark, output))
