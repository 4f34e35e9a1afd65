"""Tables maintained incrementally by streaming queries.

Each micro-batch is aggregated and appended, and rows with the same key are merged by an
order-independent function. A batch therefore writes only its own rows, no watermarks are needed,
late records are never dropped, and results do not depend on batch boundaries or restarts. Each
batch ID is committed atomically with its rows.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearily.catalog import (
    DEFAULT_OPTIONS,
    HEART,
    METRICS,
    RATE_AGGREGATIONS,
    SLEEP,
    FeatureOptions,
)
from wearily.frames import union_by_name
from wearily.jobs.incremental import CurrentScoreStore
from wearily.models.spec import Model
from wearily.operators import contacts, deliveries
from wearily.operators.activity import (
    activity_states,
    get_duplicate_sensitive_metrics,
    deduplicate_samples,
)
from wearily.operators.heart import FIRST_ENTRY, heart_states
from wearily.operators.payload_days import evaluate_messages, score_messages
from wearily.operators.resample import combine_states, series_states, value_columns
from wearily.operators.sleep import FIRST_LOG, sleep_states
from wearily.sources.merged import LoadId, MergedTable
from wearily.streaming.runner import for_each_batch, for_each_sample_batch


class LiveTable(ABC):
    """Base class for a table at ``folder/table`` that a single stream merges its batches into."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = MergedTable(spark, f"{folder}/table", self._combine)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge any mix of existing and new rows into one row per key."""

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Convert a batch to the stored table's schema."""
        return batch_df

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(self._changes(batch_df), LoadId("stream", batch_id))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._folder, self._merge)


class LatestScores(LiveTable):
    """The latest score per wearer. Older exports and rejected payloads never overwrite it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> None:
        options.features(model.features)
        super().__init__(spark, folder)
        self._model, self._options = model, options

    def follow(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that scores a message stream and merges the results into the table."""
        return self._writer(messages)

    def read(self) -> DataFrame:
        """Return n_payloads, last_status and latest score (fas, latest_day, message_id) per userid."""
        score_columns = ("freshest.fas", "freshest.latest_day", "freshest.message_id")
        last_status = F.col("last.status").alias("last_status")
        return self._table.read().select(
            "userid", "n_payloads", last_status, *score_columns
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return deliveries.to_wearer_states(
            score_messages(batch_df, [self._model], self._options)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return deliveries.merge_wearer_states(df)


class OutcomeCounts(LiveTable):
    """Score, rejection and unprocessable message counts by arrival date. Needs no predictor."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> None:
        options.features(model.features)
        super().__init__(spark, folder)
        self._model, self._options = model, options

    def follow(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that merges a message stream's outcome counts into the table."""
        return self._writer(messages)

    def read(self) -> DataFrame:
        """Return n_messages and n_payloads per received_day and outcome."""
        return self._table.read()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return deliveries.count_outcomes(
            evaluate_messages(batch_df, [self._model], self._options)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return deliveries.merge_outcome_counts(df)


class DailyActivity(LiveTable):
    """Daily aggregates per activity metric. Handles late, duplicate and out-of-order samples."""

    _KEY = ("userid", "metric")
    _RULES = (*RATE_AGGREGATIONS, "first")

    def follow(self, samples: DataFrame) -> DataStreamWriter:
        """Return a writer that merges a stream of activity samples into the table."""

        def merge_new_samples(
            batch_df: DataFrame, ledger: DataFrame | None, batch_id: int
        ) -> None:
            deduplicated_df = deduplicate_samples(
                batch_df, with_time=True, ledger=ledger
            )
            self._merge(
                series_states(deduplicated_df, self._KEY, self._RULES), batch_id
            )

        return for_each_sample_batch(samples, METRICS, self._folder, merge_new_samples)

    def read(self) -> DataFrame:
        """Return n_values, max, min, mean and first per userid, metric and day."""
        return self._table.read().select(
            *self._KEY, "day", *value_columns(*self._RULES)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return combine_states(df, self._KEY)


class HeartAndSleep(LiveTable):
    """One row per wearer and day with the heart entry and main sleep log, in any arrival order."""

    _HEART = ("resting_heart_rate", "heart_rate_bpm_mean")
    _SLEEP = ("minutes_asleep", "levels_summary_deep_minutes")

    def follow(self, heart_df: DataFrame, sleep_df: DataFrame) -> DataStreamWriter:
        """Return a writer for the union of both streams. A stream join would drop late data."""
        state_dfs = [
            heart_states(heart_df, self._HEART),
            sleep_states(sleep_df, self._SLEEP),
        ]
        return self._writer(union_by_name(state_dfs))

    def read(self) -> DataFrame:
        """Return the heart and sleep IDs and measures per userid and day, null where missing."""
        return self._table.read().select(
            "userid", "day", f"{FIRST_ENTRY}.*", f"{FIRST_LOG}.*"
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return combine_states(df, ["userid"])


class SyncGaps(LiveTable):
    """Periods longer than ``gap_threshold`` in which a wearer's device did not sync.

    A gap starts at the end of a stored contact span and ends at the wearer's next span. Gaps can
    therefore open as time advances, without any writes for wearers absent from a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_threshold: timedelta = timedelta(hours=72),
    ) -> None:
        if gap_threshold < timedelta(seconds=1):
            raise ValueError("patience must be at least a second")
        super().__init__(spark, folder)
        self._patience = gap_threshold

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that tracks syncs in any stream with userid and received_at columns."""
        return self._writer(stream_df.select("userid", "received_at"))

    def read(self) -> DataFrame:
        """Return userid, silent_since and resumed_at (null while ongoing) for each gap."""
        return contacts.find_inactivity_gaps(self._table.read(), self._patience)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return contacts.build_contact_spans(batch_df, self._patience)

    def _combine(self, df: DataFrame) -> DataFrame:
        return contacts.merge_spans(df, self._patience)


def stream_samples_to_scoreboard(
    samples: DataFrame, profiles: DataFrame, score_store: CurrentScoreStore, folder: str
) -> DataStreamWriter:
    """Return a writer that updates ``score_store`` from activity samples and static profiles.

    The store retains each wearer's daily state, so devices do not need to resend their history.
    Profiles are read once, when this function is called, rather than on every batch.
    """
    if unsupported := [
        f.name for f in score_store.features if f.source in (HEART, SLEEP)
    ]:
        raise ValueError(f"features {unsupported} can't be made from activity samples")
    score_store.learn_profiles(profiles)

    def rescore(batch_df: DataFrame, ledger: DataFrame | None, batch_id: int) -> None:
        partial_state_dfs = activity_states(
            batch_df, score_store.features, ledger=ledger
        )
        state_dfs = [combine_states(df, ["userid"]) for df in partial_state_dfs]
        wearers = batch_df.select("userid").distinct()
        score_store.add_states(
            union_by_name(state_dfs), wearers, LoadId("stream", batch_id)
        )

    return for_each_sample_batch(
        samples, get_duplicate_sensitive_metrics(score_store.features), folder, rescore
    )
