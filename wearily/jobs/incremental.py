"""Tables that are updated incrementally, without reprocessing earlier loads."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.catalog import (
    DEFAULT_OPTIONS,
    RATE_METRICS,
    RATE_AGGREGATIONS,
    FeatureOptions,
)
from wearily.frames import union_by_name
from wearily.models.spec import Model
from wearily.operators.activity import deduplicate_samples
from wearily.operators.daily import History, build_daily_states, finalize_daily_states
from wearily.operators.deliveries import latest_day_rows
from wearily.operators.payload_days import payload_daily_features
from wearily.operators.profiles import (
    combine_versions,
    get_latest_profiles,
    profile_features,
)
from wearily.operators.resample import combine_states, series_states, value_columns
from wearily.operators.scoring import current_scores
from wearily.sources.merged import LoadId, MergedTable, partition_by_wearer
from wearily.sources.tables import Feeds


class DailyFeatureStore:
    """Stores one feature row per userid and day, from the most recently received payload.

    Loads may arrive out of order and more than once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feature_names: Iterable[str] | None = None,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> None:
        self._table = MergedTable(spark, path, latest_day_rows)
        self._names = [feature.name for feature in options.features(feature_names)]
        self._options = options

    def add(self, messages: DataFrame) -> None:
        """Upsert the daily features of the accepted payloads."""
        self._table.merge(payload_daily_features(messages, self._names, self._options))

    def read(self) -> DataFrame:
        """Return the feature rows with their source message_id and user_pos."""
        return self._table.read().drop("received_at")


class DailyRateStats:
    """Daily calorie and distance statistics that account for late-arriving samples.

    Sums and counts are stored rather than means, so a load needs only its own samples. Duplicates
    of a sample must be in the same load, as they are when loads are split by received_at.
    """

    _KEY = ("userid", "metric")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, partial(combine_states, key=self._KEY))

    def add(self, samples: DataFrame, load_no: int) -> None:
        """Merge a load of samples, unless ``load_no`` has already been merged."""
        states = series_states(
            deduplicate_samples(samples, RATE_METRICS), self._KEY, RATE_AGGREGATIONS
        )
        load_states = states.withColumns(
            {"load_min": F.lit(load_no), "load_max": F.lit(load_no)}
        )
        self._table.merge(load_states, LoadId(f"load-{load_no}"))

    def read(self, since_load: int) -> DataFrame:
        """Return the statistics with each row's merge_action for loads from ``since_load`` on."""
        merge_action = (
            F.when(F.col("load_max") < since_load, "kept")
            .when(F.col("load_min") >= since_load, "inserted")
            .otherwise("updated")
        )
        statistics = value_columns(*RATE_AGGREGATIONS)
        return self._table.read().select(
            *self._KEY, "day", *statistics, merge_action.alias("merge_action")
        )


class CurrentScoreStore:
    """Stores each wearer's current score, rescoring only the wearers affected by a load.

    Daily states and the latest profiles are stored alongside the scores and clustered by wearer, so
    rescoring reads only a few rows per day for each affected wearer. Affected wearers are tracked
    in a separate small table. An interrupted load is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.features = options.features(model.features)
        self._model = model
        self._options = options
        combine_days = partial(combine_states, key=["userid"])
        self._days = MergedTable(
            spark, f"{folder}/days", combine_days, partition_by_wearer()
        )
        self._profiles = MergedTable(
            spark, f"{folder}/profiles", combine_versions, partition_by_wearer()
        )
        self._wearers = MergedTable(spark, f"{folder}/wearers", _get_latest_loads)
        self._scores = MergedTable(spark, f"{folder}/scores", _get_latest_scores)

    def add(self, feeds: Feeds, load_no: int) -> None:
        """Apply a load of new records.

        Load numbers must increase, and duplicates of a record must be in the same load.
        """
        load_id = LoadId("feeds", load_no)
        self._profiles.merge(get_latest_profiles(feeds.wearer_profiles), load_id)
        self.add_states(
            union_by_name(build_daily_states(feeds, self.features)),
            feeds.wearers(),
            load_id,
        )

    def learn_profiles(self, profiles: DataFrame) -> None:
        """Upsert changes from a full profile snapshot. They apply when a wearer is next scored."""
        latest = get_latest_profiles(profiles)
        changes = (
            latest.subtract(self._profiles.deltas())
            if self._profiles.exists()
            else latest
        )
        self._profiles.merge(changes)

    def add_states(
        self, states: DataFrame, wearers: DataFrame, load_id: LoadId
    ) -> None:
        """Merge the daily states of new records and rescore the load's ``wearers``.

        ``wearers`` includes those without a valid record. It is separate from the states so that
        feeds already aggregated by wearer and day can be combined without another shuffle.
        """
        self._wearers.merge(
            wearers.withColumn("load_max", F.lit(load_id.number)), load_id
        )
        self._days.merge(states.withColumn("load_max", F.lit(load_id.number)), load_id)
        affected_wearers = (
            self._wearers.deltas()
            .where(F.col("load_max") == load_id.number)
            .select("userid")
        )
        # Later steps reuse the join's partitioning by wearer; a hash join avoids sorting the days.
        daily_states = self._days.read(affected_wearers.hint("shuffle_hash")).where(
            F.col("day").isNotNull()
        )
        history = History(
            finalize_daily_states(daily_states, self.features),
            profile_features(self._profiles.read(affected_wearers), self._options),
            affected_wearers,
            self.features,
        )
        load_columns = dict.fromkeys(("first_load", "last_load"), F.lit(load_id.number))
        scores = current_scores(history, self._model).withColumns(load_columns)
        self._scores.merge(scores, load_id)

    def read(self) -> DataFrame:
        """Return the scores with the first and last load that affected each wearer."""
        return self._scores.read()


def _get_latest_loads(wearers: DataFrame) -> DataFrame:
    return wearers.groupBy("userid").agg(F.max("load_max").alias("load_max"))


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest = scores.groupBy("userid").agg(
        F.max_by(F.struct("status", "fas", "latest_day"), "last_load").alias("score"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return latest.select("userid", "score.*", "first_load", "last_load")
