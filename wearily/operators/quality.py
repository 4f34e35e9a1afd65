"""Report the data quality issues that scoring tolerates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import ACTIVITY_FEEDS, SLEEP
from wearily.functions.arrays import duplicate_items
from wearily.functions.columns import built_once, named_struct
from wearily.operators.payloads import drop_empty_messages
from wearily.operators.validation import (
    any_sample_has,
    any_sleep_log_has,
    decoded_feeds,
)
from wearily.statuses import ACCEPTED, OK


def find_payload_issues(evaluated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row (key, userid, issue, subject) per issue found in ``evaluate_messages`` output.

    The subject is a feed for missing_feed, no_series_time and no_sleep_date; a day for
    resting_imputed, duplicate_heart_day and duplicate_main_sleep, which are only reported for
    accepted payloads; and the status for skipped.
    """
    return drop_empty_messages(evaluated).select(
        *key, "userid", F.inline(_issue_array())
    )


@built_once
def _issue_array() -> Column:
    feeds = decoded_feeds()
    is_object = F.col("payload").isNotNull()
    is_accepted = F.col("verdict") == ACCEPTED
    heart_entries = F.filter(
        "heart", lambda entry: is_accepted & (F.array_size(entry["bpm"]) > 0)
    )
    main_sleeps = F.filter("sleep", lambda log: is_accepted & log["is_main"])
    subjects_by_issue = {
        "missing_feed": _names_if(
            {key: is_object & feed.isNull() for key, feed in feeds.items()}
        ),
        "no_series_time": _names_if(
            {key: ~any_sample_has(feeds[key], "dateTime") for key in ACTIVITY_FEEDS}
        ),
        "no_sleep_date": _names_if({SLEEP: ~any_sleep_log_has("dateOfSleep")}),
        "resting_imputed": F.filter(
            heart_entries, lambda entry: ~entry["resting_sent"]
        )["day"],
        "duplicate_heart_day": duplicate_items(heart_entries["day"]),
        "duplicate_main_sleep": duplicate_items(main_sleeps["day"]),
        "skipped": F.array(F.when(F.col("status") != OK, F.col("status"))),
    }
    return F.concat(
        *(
            _issue_structs(issue, subjects)
            for issue, subjects in subjects_by_issue.items()
        )
    )


def _names_if(conditions: Mapping[str, Column]) -> Column:
    return F.array(*(F.when(condition, name) for name, condition in conditions.items()))


def _issue_structs(issue: str, subjects: Column) -> Column:
    subject_strings = F.coalesce(subjects.cast("array<string>"), F.array())
    return F.transform(
        F.array_distinct(F.array_compact(subject_strings)),
        lambda subject: named_struct(issue=F.lit(issue), subject=subject),
    )
