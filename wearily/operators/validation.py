"""Validate each decoded payload independently. JSON null is treated as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import ACTIVITY_FEEDS, HEART, SLEEP
from wearily.frames import with_computed
from wearily.functions.columns import built_once
from wearily.functions.json_text import is_present
from wearily.functions.parsing import is_bad_number, is_invalid_time, read_number
from wearily.functions.profile import birth_year
from wearily.operators.payloads import decode_messages, drop_empty_messages, value_keys
from wearily.statuses import ACCEPTED, INVALID, MISSING_DATA


def validate_messages(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """Decode messages and add a per-payload ``verdict`` column that is cheap to filter on."""
    return with_computed(
        decode_messages(messages, with_text), verdict=payload_verdict()
    )


def accepted_payloads(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """Return the decoded payloads that pass validation."""
    return drop_empty_messages(validate_messages(messages, with_text)).where(
        F.col("verdict") == ACCEPTED
    )


def decoded_feeds() -> dict[str, Column]:
    """Map the payload key of each of the nine feeds to its decoded column."""
    activity = {
        feed: F.col("activity")[metric] for feed, metric in ACTIVITY_FEEDS.items()
    }
    return activity | {HEART: F.col("heart"), SLEEP: F.col("sleep")}


def any_sample_has(samples: Column, key: str) -> Column:
    """Check whether any sample in an activity feed has a non-null value for ``key``."""
    return F.exists(samples, lambda sample: sample["fields"][key].isNotNull())


def any_sleep_log_has(key: str) -> Column:
    """Check whether any sleep log has a non-null value for ``key``."""
    return F.exists("sleep", lambda log: is_present(log["fields"][key]))


@built_once
def payload_verdict() -> Column:
    """Return the validation status of a decoded payload.

    The status is ``missing_data`` if a feed or field required by the features is missing,
    ``invalid`` if a value is present but unusable, and ``accepted`` otherwise. A payload without
    a userid is always invalid.
    """
    activity = F.map_values("activity")
    is_incomplete = (
        F.col("heart").isNull()
        | F.col("sleep").isNull()
        | ~any_sleep_log_has("dateOfSleep")
        | ~any_sleep_log_has("levels")
        | F.exists(activity, _activity_is_incomplete)
        | F.exists("heart", _heart_entry_is_incomplete)
    )
    is_invalid = (
        _profile_is_invalid(F.col("profile"))
        | ~any_sleep_log_has("isMainSleep")
        | F.exists("sleep", _sleep_log_is_invalid)
        | F.exists(activity, lambda samples: F.exists(samples, _sample_is_invalid))
        | F.exists("heart", _heart_entry_is_invalid)
    )
    return (
        F.when(F.col("userid").isNull(), INVALID)
        .when(is_incomplete, MISSING_DATA)
        .when(is_invalid, INVALID)
        .otherwise(ACCEPTED)
    )


def _activity_is_incomplete(samples: Column) -> Column:
    """Check for a null array, values with no timestamps, or a sole, misnamed ``value`` field."""

    def non_null_keys(sample: Column) -> Column:
        return F.filter(
            value_keys(sample), lambda key: sample["fields"][key].isNotNull()
        )

    n_keys = F.array_size(
        F.array_distinct(F.flatten(F.transform(samples, non_null_keys)))
    )
    has_no_timestamps = ~any_sample_has(samples, "dateTime")
    return (
        F.when(samples.isNull(), True)
        .when(any_sample_has(samples, "value"), has_no_timestamps)
        .otherwise((n_keys == 1) | (has_no_timestamps & (n_keys > 1)))
    )


def _heart_entry_is_incomplete(entry: Column) -> Column:
    has_value = F.exists(entry["bpm_texts"], lambda text: text.isNotNull())
    return (
        entry["n_summaries"].isNull()
        | entry["bpm"].isNull()
        | ((entry["n_summaries"] > 0) & entry["day_text"].isNull())
        | (entry["has_times"] != has_value)
    )


def _profile_is_invalid(profile: Column) -> Column:
    return (
        birth_year(profile["date_of_birth"]).isNull()
        | profile["gender"].isNull()
        | profile["weight"].isNull()
        | profile["height"].isNull()
        | (profile["height"] == 0)
    )


def _sleep_log_is_invalid(log: Column) -> Column:
    return log["day"].isNull() & is_present(log["fields"]["dateOfSleep"])


def _sample_is_invalid(sample: Column) -> Column:
    fields = sample["fields"]

    def is_invalid_extra_value(key: Column) -> Column:
        is_extra = key.startswith("value") & (key != "value")
        return is_extra & is_bad_number(fields[key], read_number(fields[key]))

    return (
        is_invalid_time(fields["dateTime"], sample["ts"])
        | is_bad_number(fields["value"], sample["value"])
        | F.exists(F.map_keys(fields), is_invalid_extra_value)
    )


def _heart_entry_is_invalid(entry: Column) -> Column:
    invalid_bpm_flags = F.zip_with(entry["bpm_texts"], entry["bpm"], is_bad_number)
    return (
        (entry["n_summaries"] == 0)
        | is_invalid_time(entry["day_text"], entry["day"])
        | is_bad_number(entry["resting_text"], entry["resting"])
        | F.array_contains(invalid_bpm_flags, True)
    )
