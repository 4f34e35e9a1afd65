"""Helpers for running streaming queries.

Streaming jobs return an unstarted ``DataStreamWriter``. Call ``start()`` on it to run indefinitely,
or pass it to ``drain`` to process the available data and stop. A job restarted with the same
directory resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wearily.frames import cached
from wearily.operators.activity import parse_dated_samples
from wearily.operators.ledger import combine_entries, build_ledger_entries
from wearily.sources.merged import MergedTable, partition_by_week


def build_checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``folder/checkpoint``."""
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def for_each_batch(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each batch and its ID. The last batch may be replayed on restart."""
    return build_checkpointed_writer(stream_df, folder).foreachBatch(handler)


def for_each_sample_batch(
    samples: DataFrame,
    metrics: Sequence[str],
    folder: str,
    handler: Callable[[DataFrame, DataFrame | None, int], None],
) -> DataStreamWriter:
    """Call ``handler`` with each activity sample batch, the deduplication ledger and the batch ID.

    The ledger tracks the samples of ``metrics`` seen in earlier batches. It is updated only after
    the handler succeeds, so a replayed batch is either still treated as new or already applied.
    """
    ledger = MergedTable(
        samples.sparkSession,
        f"{folder}/ledger",
        combine_entries,
        partition_by_week("week"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            combine_entries(
                build_ledger_entries(parse_dated_samples(batch_df, metrics))
            )
        ) as entries:
            handler(
                batch_df,
                ledger.read(entries.drop("mask")) if ledger.exists() else None,
                batch_id,
            )
            ledger.merge(entries)

    return for_each_batch(samples.drop("received_at"), folder, process_batch)


def get_delivery_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a name for the current batch that is stable across restarts and unique per query."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:010d}"


def drain(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
