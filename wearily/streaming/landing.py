"""Ingest a message topic into the four feed tables used by the feed jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wearily.operators.deliveries import ARRIVAL_ORDER, latest_day_rows
from wearily.operators.landing import FEEDS_BY_TABLE, feed_days, build_feed_table
from wearily.operators.replies import quarantine_rows
from wearily.operators.validation import validate_messages
from wearily.sources.folders import Folder
from wearily.sources.merged import LoadId, MergedTable
from wearily.sources.stored import append_idempotent, replace_folder, staged
from wearily.sources.tables import Feeds
from wearily.statuses import ACCEPTED
from wearily.streaming.runner import get_delivery_name, for_each_batch


class LandedFeeds:
    """Records for each wearer, feed and day, from the latest accepted payload with data for it.

    Each batch appends only its own days to ``folder/days``. Rejected payloads are written to
    ``folder/rejected_payloads``, and bodies that are not JSON arrays to ``folder/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        deduplicate = partial(latest_day_rows, key=("userid", "feed"))
        self._days = MergedTable(spark, f"{folder}/days", deduplicate)

    def follow(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that ingests a stream of messages."""
        return for_each_batch(messages, self._folder, self._land)

    def publish(self) -> Feeds:
        """Write a snapshot of the four feed tables so ``folder`` can be used as a ``data_dir``."""
        folder = Folder(self._spark, self._folder)
        for table_name in FEEDS_BY_TABLE:
            feed_df = build_feed_table(self._days.read(), table_name)
            replace_folder(folder, f"{table_name}.parquet", feed_df.write.parquet)
        return Feeds.read(self._spark, self._folder)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("verdict") == ACCEPTED
        batch_name = get_delivery_name(batch_df, batch_id)
        payloads_df = validate_messages(batch_df, with_text=True).select(
            *ARRIVAL_ORDER,
            "reason",
            "body",
            "userid",
            F.col("verdict").alias("status"),
            F.when(~is_accepted, F.col("payload_text")).alias("payload_text"),
            F.inline_outer(F.when(is_accepted, feed_days())),
        )
        day_columns = ("feed", "day", "records")
        with staged(payloads_df, self._folder) as staged_df:
            rejected_df = staged_df.dropna(subset="payload_text").drop(
                "reason", "body", *day_columns
            )
            append_idempotent(
                rejected_df, f"{self._folder}/rejected_payloads", batch_name
            )
            append_idempotent(
                quarantine_rows(staged_df), f"{self._folder}/quarantine", batch_name
            )
            days_df = staged_df.dropna(subset="feed").select(
                "userid", *ARRIVAL_ORDER, *day_columns
            )
            self._days.merge(days_df, LoadId("stream", batch_id))
