"""Tests for landing messages in feed tables and erasing wearer data. All data is synthetic."""

import json
from datetime import datetime

import pytest

from tests.builders import (
    example_payload,
    heart_entry,
    messages,
    samples,
    sleep_log,
    table,
)
from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from wearily.cli import main
from wearily.jobs import erasure
from wearily.operators.payload_days import payload_daily_features
from wearily.plans.feeds import daily_feature_table
from wearily.sources.merged import MergedTable
from wearily.sources.stored import read_appended, staged
from wearily.sources.tables import read_table, table_path
from wearily.sources.topics import FolderTopic


def land_bodies(spark, tmp_path, *bodies, first_id=0):
    topic = f"{tmp_path}/topic"
    landing_dir = f"{tmp_path}/landed"
    FolderTopic(topic).publish(
        messages(spark, *bodies, first_id=first_id), f"from-{first_id}"
    )
    main(["land-feeds", topic, landing_dir])
    return landing_dir


def test_landed_feed_features_match_message_features(spark, tmp_path):
    tied_samples = samples(("2024-03-02", "7"), ("2024-03-02", "3"), (None, "1"))
    payload = example_payload() | {"activities-steps": tied_samples}
    landing_dir = land_bodies(spark, tmp_path, [payload, {"userid": "bo"}], "[{", [])
    expected_df = payload_daily_features(
        messages(spark, [payload]).select("body")
    ).drop("user_pos")
    assert_same_rows(daily_feature_table(spark, landing_dir), expected_df)
    for name in ("activity_samples", "heart_days", "sleep_logs", "wearer_profiles"):
        written_df = spark.read.parquet(table_path(landing_dir, name))
        assert written_df.dtypes == read_table(spark, landing_dir, name).dtypes
        assert (
            written_df.select(written_df.columns[0]).distinct().count()
            == written_df.count()
        )
    rejected_df = read_appended(
        spark, f"{landing_dir}/rejected_payloads", "payload_text string"
    )
    assert collect_sorted_tuples(rejected_df) == [('{"userid":"bo"}',)]
    assert collect_sorted_tuples(
        read_appended(spark, f"{landing_dir}/quarantine", "body string")
    ) == [("[{",)]


def test_resent_day_supersedes_original_in_any_ingestion_order(spark, tmp_path):
    resent_payload = example_payload(
        heartrate=[heart_entry("2024-03-02", {"restingHeartRate": 3e9}, [70.5, "7e1"])],
        sleep=[sleep_log("2024-03-02", 9, is_main="yes")],
    )
    land_bodies(spark, tmp_path, [resent_payload], first_id=5)
    landing_dir = land_bodies(spark, tmp_path, [example_payload()])
    sleep_rows = collect_sorted_tuples(
        read_table(spark, landing_dir, "sleep_logs"), "date_of_sleep", "is_main_sleep"
    )
    assert sleep_rows == [
        ("2024-03-01", True),
        ("2024-03-02", None),
        ("2024-03-04", True),
    ]
    heart_df = read_table(spark, landing_dir, "heart_days").where(
        "date_time = '2024-03-02'"
    )
    assert collect_sorted_tuples(heart_df, "resting_heart_rate", "dataset.bpm") == [
        (None, [None, 70])
    ]


def test_large_batch_is_merged_from_many_small_partitions(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    original_merge = MergedTable.merge
    partition_counts = []

    def merge_and_count_partitions(target_table, df, load_id):
        partition_counts.append(df.rdd.getNumPartitions())
        original_merge(target_table, df, load_id)

    monkeypatch.setattr(MergedTable, "merge", merge_and_count_partitions)
    monkeypatch.setattr(
        "wearily.sources.stored.STAGED_BYTES_PER_TASK", 4096, raising=False
    )
    userids = sorted(f"u{n}" for n in range(2 * parallelism))
    landing_dir = land_bodies(
        spark, tmp_path, *([example_payload(userid=userid)] for userid in userids)
    )
    assert min(partition_counts) > 2 * parallelism
    profiles_df = read_table(spark, landing_dir, "wearer_profiles")
    assert collect_sorted_tuples(profiles_df, "userid") == [
        (userid,) for userid in userids
    ]
    assert not list(tmp_path.glob("landed/_staged-*"))


def test_staging_cleans_up_and_restores_partition_size_on_failure(spark, tmp_path):
    (tmp_path / "other").touch()
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with pytest.raises(InterruptedError), staged(
        spark.range(2), str(tmp_path)
    ) as staged_df:
        assert collect_sorted_tuples(staged_df) == [(0,), (1,)]
        raise InterruptedError
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


@pytest.fixture
def stored(spark, tmp_path):
    """Write tables in which only the wearer "gone" is inactive as of the March 25 cutoff."""
    multi_wearer_body = '[{"userid": "g\\u006fne"}, "text", {"userid": 7, "x": 1e999}, {"userid": "gone"}]'
    rows_by_table = {
        "topic_messages": [
            {"message_id": 0, "body": multi_wearer_body},
            {"message_id": 1, "body": '{"userid": "gone"}'},
            {
                "message_id": 2,
                "body": '[ {"userid": 7} ]',
                "received_at": datetime(2024, 3, 25),
            },
        ],
        "message_files": [{"file_name": "a", "body": json.dumps([{"userid": "gone"}])}],
        "activity_samples": [{"userid": "gone"}, {"userid": "gone"}, {"userid": "7"}],
        "fatigue_surveys": [{"userid": "gone"}, {"userid": "Gone"}, {"userid": None}],
    }
    for name in erasure.TABLES:
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            table_path(tmp_path, name)
        )
    return str(tmp_path)


def test_interrupted_erasure_resumes_with_same_wearers(spark, stored, monkeypatch):
    output_dir = f"{stored}/copies"
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "_without_payloads", None)
        main(["erase", stored, output_dir, "--cutoff=2024-03-25"])
    late_df = table(
        spark, "heart_days", [{"userid": "gone", "received_at": datetime(2024, 4, 1)}]
    )
    late_df.write.parquet(table_path(stored, "heart_days"), mode="append")

    report = collect_dicts(
        erasure.erase_inactive_wearers(spark, stored, output_dir, "2024-03-25")
    )
    assert all(
        row["n_after"] == row["n_before"] * (row["userid"] != "gone") for row in report
    )
    assert sum(row["n_before"] - row["n_after"] for row in report) == 7
    assert collect_sorted_tuples(
        read_table(spark, output_dir, "topic_messages"), "message_id", "body"
    ) == [
        (0, '["text",{"userid":7,"x":1e999}]'),
        (1, '{"userid": "gone"}'),
        (2, '[ {"userid": 7} ]'),
    ]
    assert collect_sorted_tuples(read_table(spark, output_dir, "message_files")) == [
        ("a", "[]")
    ]
    assert collect_sorted_tuples(
        read_table(spark, output_dir, "fatigue_surveys"), "userid"
    ) == [(None,), ("Gone",)]
    unchecked = collect_sorted_tuples(spark.read.parquet(f"{output_dir}/not_checked"))
    assert unchecked == [("topic_messages", 1, None, "not_array")]
    with pytest.raises(ValueError, match="another cutoff"):
        erasure.erase_inactive_wearers(spark, stored, output_dir, "2024-04-01")
    with pytest.raises(ValueError, match="not empty"):
        erasure.erase_inactive_wearers(spark, stored, stored, "2024-03-25")
