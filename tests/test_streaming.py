"""Streams that get their input out of order, in several batches and with stops in between."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    EXAMPLE_MODEL,
    SMALL_NETWORK,
    START,
    example_payload,
    messages,
    table,
)
from tests.helpers import assert_same_rows, open_duckdb, collect_sorted_tuples
from wearily.operators.replies import decode_replies
from wearily.plans import scores_sql, streams, streams_sql
from wearily.sources.tables import SCHEMAS, read_table_stream, table_path
from wearily.sources.topics import FolderTopic
from wearily.streaming import service
from wearily.streaming.live_tables import DailyActivity, SyncGaps
from wearily.streaming.runner import drain

MESSAGES = ["topic_messages"]
SAMPLES = ["activity_samples"]
STREAMS = {
    streams.fatigue_scores_stream: (MESSAGES, streams_sql.REPLY_ELEMENTS),
    streams.read_message_stream: (MESSAGES, streams_sql.RELAYED_MESSAGES),
    streams.stream_archive_messages: (MESSAGES, streams_sql.ARCHIVE_DIGESTS),
    streams.stream_latest_scores: (MESSAGES, streams_sql.LATEST_SCORES),
    streams.stream_outcome_counts: (MESSAGES, streams_sql.DAILY_OUTCOME_COUNTS),
    streams.stream_land_feeds: (MESSAGES, streams_sql.LANDED_TOTALS),
    streams.stream_daily_activity: (SAMPLES, streams_sql.DAILY_ACTIVITY),
    streams.stream_feed_scores: (SAMPLES, scores_sql.CURRENT_LINEAR_SCORES),
    streams.stream_silent_wearers: (SAMPLES, streams_sql.INACTIVITY_GAPS),
    streams.stream_align_heart_sleep: (
        ["heart_days", "sleep_logs"],
        streams_sql.HEART_AND_SLEEP,
    ),
}


def split_into_random_thirds(path, with_copies):
    rows = pq.read_table(path)
    if with_copies:
        rows = pa.concat_tables([rows, rows.slice(0, len(rows) // 5)])
    order = np.random.default_rng(0).permutation(len(rows))
    return [rows.take(part) for part in np.array_split(order, 3)]


def remove_last_commit(output: Path):
    """Leave things as a stop does that comes after a batch was written, before it was noted."""
    commits = output / "checkpoint" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_order_batches_and_restarts_do_not_matter(spark, small_dir, tmp_path, query):
    streamed, statement = STREAMS[query]
    data = tmp_path / "data"
    output = tmp_path / "output"
    data.mkdir()
    for name in SCHEMAS.keys() - streamed:
        shutil.copyfile(table_path(small_dir, name), table_path(data, name))
    thirds = {
        n: split_into_random_thirds(table_path(small_dir, n), streamed != MESSAGES)
        for n in streamed
    }

    def deliver(number):
        for name in streamed:
            os.makedirs(table_path(data, name), exist_ok=True)
            path = f"{table_path(data, name)}/{number}.parquet"
            pq.write_table(thirds[name][number], path)
            written = (START - timedelta(days=30 * number)).timestamp()
            os.utime(path, (written, written))

    deliver(0)
    query(spark, str(data), output=output)
    deliver(1)
    query(spark, str(data), output=output)
    remove_last_commit(output)
    deliver(2)
    assert_same_rows(
        query(spark, str(data), output=output), open_duckdb(small_dir).sql(statement)
    )


def test_one_long_run_of_small_batches(spark, small_dir, tmp_path):
    folder = table_path(tmp_path, "activity_samples")
    os.mkdir(folder)
    thirds = split_into_random_thirds(
        table_path(small_dir, "activity_samples"), with_copies=True
    )
    for number, rows in enumerate(thirds * 2):
        pq.write_table(rows, f"{folder}/{number}.parquet")
    daily = DailyActivity(spark, f"{tmp_path}/daily")
    drain(
        daily.follow(
            read_table_stream(spark, tmp_path, "activity_samples", files_per_batch=1)
        )
    )
    assert (tmp_path / "daily/checkpoint/commits/5").exists()
    assert_same_rows(
        daily.read(), open_duckdb(small_dir).sql(streams_sql.DAILY_ACTIVITY)
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_daily_activity,
        streams.stream_feed_scores,
        streams.stream_silent_wearers,
    ],
    ids=lambda query: query.__name__,
)
def test_a_batch_writes_its_own_rows_however_large_the_table(
    spark, small_dir, tmp_path, query
):
    def rows_written_for_one_sample(wearers):
        data = tmp_path / f"data-{wearers}"
        output = tmp_path / f"output-{wearers}"
        data.mkdir()
        for name in SCHEMAS.keys() - SAMPLES:
            shutil.copyfile(table_path(small_dir, name), table_path(data, name))

        def files_after(first, end):
            spark.range(first, end, numPartitions=1).selectExpr(
                "id AS sample_id",
                f"string(id % {wearers}) AS userid",
                "'activities-calories' AS feed",
                f"concat('2024-03-1', id div {wearers}) AS date_time",
                "'1' AS reading",
                "to_timestamp_ntz(date_time) AS received_at",
            ).write.parquet(table_path(data, *SAMPLES), mode="append")
            query(spark, str(data), output=output)
            return set(output.rglob("part-*.parquet"))

        before = files_after(0, 5 * wearers)
        written = files_after(5 * wearers, 5 * wearers + 1) - before
        return sum(pq.read_metadata(path).num_rows for path in written)

    assert (
        0 < rows_written_for_one_sample(100) == rows_written_for_one_sample(1000) <= 4
    )


def test_a_batch_that_was_scored_is_not_scored_again_by_the_next_model(spark, tmp_path):
    class Unreachable:
        def publish(self, messages, delivery):
            raise ConnectionError("the output topic is down")

    requests = FolderTopic(f"{tmp_path}/in")
    replies = FolderTopic(f"{tmp_path}/out")
    state = f"{tmp_path}/state"
    requests.publish(messages(spark, [example_payload()], "[{"), "first")
    doomed = service.build_scoring_service(
        requests.subscribe(spark), EXAMPLE_MODEL, Unreachable(), state
    )
    with pytest.raises(StreamingQueryException, match="is down"):
        drain(doomed)
    requests.publish(messages(spark, [example_payload()], first_id=2), "second")
    drain(
        service.build_scoring_service(
            requests.subscribe(spark), SMALL_NETWORK, replies, state
        )
    )
    assert collect_sorted_tuples(
        service.read_results(spark, state), "message_id", "model_name", "status"
    ) == [
        (0, "example", "ok"),
        (2, "network", "insufficient_days"),
    ]
    answers = decode_replies(replies.read(spark), ["message_id"])
    assert collect_sorted_tuples(answers, "message_id", "fas") == [
        (0, pytest.approx(29.04)),
        (2, None),
    ]
    assert (
        '"fas":"29.0'
        in collect_sorted_tuples(replies.read(spark), "message_id", "body")[0][1]
    )
    assert collect_sorted_tuples(
        service.read_quarantine(spark, state), "message_id", "body"
    ) == [(1, "[{")]


def test_a_silence_opens_closes_and_is_split_by_a_late_contact(spark, tmp_path):
    def at(hours):
        return START + timedelta(hours=hours)

    def after(*contacts):
        rows = [
            {"userid": userid, "received_at": at(hours)} for userid, hours in contacts
        ]
        path = table_path(tmp_path, "activity_samples")
        table(spark, "activity_samples", rows).write.parquet(path, mode="append")
        silences = SyncGaps(spark, f"{tmp_path}/watch")
        drain(silences.follow(read_table_stream(spark, tmp_path, "activity_samples")))
        return collect_sorted_tuples(silences.read())

    assert after(("ann", 0), ("bo", 72)) == []
    assert after(("bo", 73)) == [("ann", at(0), None)]
    assert after(("ann", 145)) == [("ann", at(0), at(145))]
    assert after(("ann", 72)) == [("ann", at(72), at(145))]
