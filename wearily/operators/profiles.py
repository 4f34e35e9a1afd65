"""Deduplicate ingested profiles (one row per wearer and version) and derive their features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.functions.columns import built_once, alias_columns
from wearily.functions.json_text import allow_duplicate_keys
from wearily.functions.profile import profile_measures


def get_latest_profiles(
    profiles: DataFrame, key: Sequence[str] = ("userid",)
) -> DataFrame:
    """Return the latest ``profile`` struct per key. Nulls are not filled from older versions."""
    version = F.struct(
        "received_at", "profile_id", "date_of_birth", "gender", "weight", "height"
    )
    return combine_versions(profiles.select(*key, version.alias("profile")), key)


def combine_versions(
    versions: DataFrame, key: Sequence[str] = ("userid",)
) -> DataFrame:
    """Deduplicate a union of :func:`get_latest_profiles` results, keeping the latest row per key."""
    return versions.groupBy(*key).agg(F.max("profile").alias("profile"))


def current_profiles(
    profiles: DataFrame,
    options: FeatureOptions = DEFAULT_OPTIONS,
    key: Sequence[str] = ("userid",),
) -> DataFrame:
    """Return the profile_id, age, gender code, weight, height and bmi of each key's latest profile."""
    return profile_features(get_latest_profiles(profiles, key), options, key)


def profile_features(
    latest_profiles: DataFrame,
    options: FeatureOptions,
    key: Sequence[str] = ("userid",),
) -> DataFrame:
    """Compute the :func:`current_profiles` columns from :func:`get_latest_profiles` output."""
    allow_duplicate_keys(latest_profiles.sparkSession)
    return latest_profiles.select(*key, "profile.profile_id", *profile_columns(options))


@built_once
def profile_columns(options: FeatureOptions) -> list[Column]:
    """Return the five feature columns derived from the ``profile`` struct."""
    return alias_columns(profile_measures(F.col("profile"), options))
