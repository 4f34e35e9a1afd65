"""Tests for stored tables, append-only folders, topics and document folders."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import EXAMPLE_MODEL, example_payload, messages, table
from tests.helpers import collect_dicts, collect_sorted_tuples
from wearily.frames import create_small_df
from wearily.jobs.files import score_folder
from wearily.jobs.messages import score_to_tables, set_aside, validate_to_tables
from wearily.operators.payloads import find_malformed_messages
from wearily.sources import documents, topics
from wearily.sources.folders import Folder, checkpoint_dataframe, new_folder_path
from wearily.sources.merged import (
    COMPACTION_FACTOR,
    RETAINED_COMMITS,
    LoadId,
    MergedTable,
    partition_by_week,
    list_compacted_folders,
)
from wearily.sources.stored import (
    StoredTable,
    append_idempotent,
    read_appended,
    save_table,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def make_daily_counts(spark, *days):
    return create_small_df(
        spark, [{"day": day, "n": 1} for day in days], "day date, n bigint"
    )


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def with_failing_column(rows):
    return rows.withColumn("n", F.raise_error("stopped").cast("long"))


def stored(spark, path, *columns):
    return collect_sorted_tuples(StoredTable(spark, str(path)).read(), *columns)


def test_rerun_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    save_table(make_daily_counts(spark, MARCH), str(tmp_path))
    names_before = {path.name for path in tmp_path.rglob("*")}
    assert collect_sorted_tuples(
        save_table(make_daily_counts(spark, APRIL), str(tmp_path))
    ) == [(APRIL, 1)]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/current")) == [
        (APRIL, 1)
    ]
    assert (
        save_table(make_daily_counts(spark), str(tmp_path)).dtypes
        == make_daily_counts(spark).dtypes
    )
    assert stored(spark, tmp_path) == []
    assert names_before < {path.name for path in tmp_path.rglob("*")}


def test_failed_rerun_preserves_previous_version(spark, tmp_path, monkeypatch):
    save_table(make_daily_counts(spark, MARCH), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        save_table(with_failing_column(make_daily_counts(spark, APRIL)), str(tmp_path))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == [(MARCH, 1)]

    def fail_on_final_rename(folder, name, new_name, original_rename=Folder.rename):
        if new_name == "current":
            raise InterruptedError
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", fail_on_final_rename)
    with pytest.raises(InterruptedError):
        save_table(make_daily_counts(spark, APRIL), str(tmp_path))
    assert stored(spark, tmp_path) == [(MARCH, 1)]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    def open_table(combine=add_up):
        return MergedTable(spark, str(tmp_path), combine, partition_by_week("day"))

    failing_table = open_table(lambda rows: with_failing_column(add_up(rows)))
    open_table().merge(make_daily_counts(spark, MARCH, APRIL), LoadId("feed", 1))
    with pytest.raises(PySparkException, match="stopped"):
        failing_table.merge(make_daily_counts(spark, APRIL), LoadId("feed", 2))
    assert collect_sorted_tuples(open_table().read()) == [(MARCH, 1), (APRIL, 1)]
    for load_number in (2, 2, 1):
        open_table().merge(make_daily_counts(spark, APRIL), LoadId("feed", load_number))
    open_table().merge(make_daily_counts(spark), LoadId("feed", 3))
    with pytest.raises(PySparkException, match="stopped"):
        failing_table.compact()
    assert collect_sorted_tuples(open_table().read()) == [(MARCH, 1), (APRIL, 2)]
    assert collect_sorted_tuples(
        open_table().read(make_daily_counts(spark, APRIL).drop("n"))
    ) == [(APRIL, 2)]

    open_table().compact()
    open_table().merge(make_daily_counts(spark, APRIL), LoadId("feed", 3))
    assert collect_sorted_tuples(open_table().deltas()) == [(MARCH, 1), (APRIL, 2)]
    assert len(list_compacted_folders(Folder(spark, tmp_path))) == 3


def test_small_loads_are_compacted_without_rewriting_the_table(spark, tmp_path):
    totals = MergedTable(spark, str(tmp_path), add_up)
    totals.merge(
        spark.range(19_000).selectExpr("date_from_unix_date(id) AS day", "id AS n")
    )
    initial_files = set(totals.read().inputFiles())
    for load_count in range(1, 4 * COMPACTION_FACTOR):
        totals.merge(make_daily_counts(spark, APRIL))
        assert collect_sorted_tuples(totals.read().where(F.col("day") == APRIL)) == [
            (APRIL, load_count)
        ]
    assert initial_files < set(totals.read().inputFiles())
    assert totals.deltas().count() <= 19_000 + COMPACTION_FACTOR + 1
    assert len(list(tmp_path.iterdir())) <= RETAINED_COMMITS + COMPACTION_FACTOR + 2


def test_quarantine_deduplicates_messages(spark, tmp_path):
    for bodies in (["{"], ["{", "[]", ""]):
        set_aside(find_malformed_messages(messages(spark, *bodies)), str(tmp_path))
    assert collect_sorted_tuples(
        read_appended(spark, str(tmp_path), "message_id bigint")
    ) == [(0,), (2,)]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        append_idempotent(
            with_failing_column(make_daily_counts(spark, MARCH)), str(tmp_path), "first"
        )
    for batch_id, day in (("first", MARCH), ("first", APRIL), ("second", APRIL)):
        append_idempotent(make_daily_counts(spark, day), str(tmp_path), batch_id)
    assert collect_sorted_tuples(read_appended(spark, str(tmp_path), "day date")) == [
        (MARCH,),
        (APRIL,),
    ]


def test_temporary_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder_path(spark, "work").startswith(checkpoint_dir)
    assert collect_sorted_tuples(
        checkpoint_dataframe(make_daily_counts(spark, MARCH))
    ) == [(MARCH, 1)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_files_with_edge_case_names_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "LISTING_PAGE", 5)
    names = [
        "a b.json",
        "x.gz",
        "../up",
        "_hidden",
        ".dot",
        "",
        "a:b",
        "[*]",
        "100%",
        "ü" * 300,
    ]
    names += ["c.json._COPYING_", ".x.gz.crc", "trött\n", "n" * 255]
    bodies = ["", "[]\r\n", "\N{BYTE ORDER MARK}ü\N{SLEEPING FACE}", " "]
    rows = [
        {"file_name": n, "body": bodies[i % len(bodies)]} for i, n in enumerate(names)
    ]
    files_df = table(spark, "message_files", rows)
    folder = documents.unpack_documents(files_df, str(tmp_path / "in box"))
    restored_df = documents.restore_file_names(
        documents.read_documents(spark, folder), files_df
    )
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(files_df)
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]
    assert collect_sorted_tuples(documents.read_documents(spark, f"{folder}/x.gz")) == [
        ("x.gz", "[]\r\n")
    ]


def test_remote_folder_is_listed_via_hadoop_filesystem(spark, tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "_a.json").write_text("[]")
    (tmp_path / "b.json").touch()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./inbox", tmp_path.as_uri())
    remote_folder = Folder(spark, "viewfs://remote/inbox")
    assert sorted(remote_folder.files()) == [(b"_a.json", 2), (b"b.json", 0)]


def test_score_folder_replies_to_json_arrays_and_records_rejected_files(
    spark, tmp_path
):
    # Synthetic files; one is deliberately invalid UTF-8.
    contents = {"a.json": b"[]", "b.json": b"", "c.json": b"{}", "d.json": b'["\xff"]'}
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    score_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), EXAMPLE_MODEL)
    replies = {
        path.name: path.read_text() for path in (tmp_path / "out/replies").iterdir()
    }
    assert replies == {"a.json": "[]"}
    assert stored(spark, tmp_path / "out/unanswered") == [
        ("b.json", "empty"),
        ("c.json", "not_array"),
        ("d.json", "malformed"),
    ]


def test_rerun_overwrites_scores_without_duplicating_quarantined_messages(
    spark, tmp_path
):
    score_to_tables(messages(spark, "[{", [{}, {}]), [EXAMPLE_MODEL], str(tmp_path))
    rerun_df = messages(spark, "[{", [example_payload()], None)
    assert collect_sorted_tuples(
        score_to_tables(rerun_df, [EXAMPLE_MODEL], str(tmp_path)), "status"
    ) == [("ok",)]
    quarantined = stored(
        spark, tmp_path / "quarantine", "message_id", "reason", "n_bytes", "body"
    )
    assert quarantined == [(0, "malformed", 2, "[{"), (2, "empty", 0, None)]


def test_rejected_payloads_are_stored_with_json_text(spark, tmp_path):
    validate_to_tables(
        messages(spark, [example_payload(), {"userid": 7.0}, None]), str(tmp_path)
    )
    rejected = stored(
        spark, tmp_path / "rejected_payloads", "user_pos", "status", "payload_text"
    )
    assert rejected == [(1, "invalid", '{"userid":7.0}'), (2, "invalid", "null")]


def test_folder_topic_assigns_unique_message_ids(spark, tmp_path):
    topic = topics.open_topic(None, str(tmp_path / "topic"))
    assert topic.read(spark).count() == 0
    for batch_id in ("first", "second"):
        topic.publish(
            messages(spark, "a", "b", "c").select("body").repartition(2), batch_id
        )
    assert topic.read(spark).dropna().select("message_id").distinct().count() == 6


def test_kafka_record_conversion_and_source_options(spark):
    produced_df = topics.to_kafka_records(
        messages(spark, "ü", first_id=5).drop("received_at")
    )
    assert collect_dicts(produced_df) == [
        {"value": "ü".encode(), "headers": [{"key": "message_id", "value": b"5"}]}
    ]
    consumed_df = produced_df.withColumns(
        {
            "partition": F.lit(2),
            "offset": F.lit(9),
            "timestamp": F.expr("timestamp '2024-03-01'"),
        }
    )
    assert collect_sorted_tuples(topics.from_kafka_records(consumed_df)) == [
        ((2 << topics.OFFSET_BITS) + 9, datetime(2024, 3, 1), "ü")
    ]
    assert topics.open_topic("broker.invalid:9092", "in").source_options(
        batch_limit=10
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "in",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }


def test_connector_options_are_forwarded():
    options = {"startingOffsets": '{"in": {"0": 42}}', "kafka.security.protocol": "SSL"}
    topic = topics.open_topic("broker.invalid:9092", "in", options)
    assert options.items() <= topic.source_options().items()
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "in",
        "kafka.security.protocol": "SSL",
    }


def test_handover_offsets_are_converted_to_starting_offsets():
    options = topics.KafkaTopic("b", "in").source_options(
        after=topics.Handover(2, {1: 41})
    )
    assert options["startingOffsets"] == '{"in": {"0": -2, "1": 42}}'
    with pytest.raises(ValueError, match="partitions 0 to 1"):
        topics.Handover(2, {2: 0})
