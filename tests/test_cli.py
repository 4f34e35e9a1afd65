"""End-to-end tests for the CLI commands."""

import json

import pytest

from tests.builders import EXAMPLE_MODEL, example_payload, messages, sleep_log
from tests.helpers import assert_same_rows, collect_sorted_tuples
from wearily.cli import main
from wearily.models.artifacts import export_model_files
from wearily.models.network import DenseNetwork
from wearily.models.spec import Model
from wearily.plans import feeds_sql, messages_sql, scores_sql
from wearily.sources.stored import StoredTable
from wearily.sources.tables import table_path
from wearily.sources.topics import FolderTopic


def build_model_args(spark, model, base_dir):
    files = export_model_files(spark, model, str(base_dir / "model"))
    names = ("scaler", "model", "features", "parameters")
    return [f"--{name}={getattr(files, name)}" for name in names]


def adder(*features):
    """Build a linear model that sums the features of a single day."""
    ones = (1,) * len(features)
    zeros = (0,) * len(features)
    return Model(
        "adder", features, ones, zeros, 1, 0, predictor=DenseNetwork.linear(ones, 0)
    )


@pytest.fixture
def model_arguments(spark, tmp_path):
    return build_model_args(spark, EXAMPLE_MODEL, tmp_path)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "my export.json").write_text(json.dumps([example_payload()], indent=2))
    (input_dir / "cut off.json").write_text("[{")
    return str(input_dir)


def test_score_files_in_single_precision(tmp_path, inbox, model_arguments):
    main(["score-files", inbox, f"{tmp_path}/out", "--float32", *model_arguments])
    (reply,) = json.loads((tmp_path / "out/replies/my export.json").read_text())
    assert json.loads(reply["fas"]) == pytest.approx([29.04], rel=1e-6)


def test_serve_scores_replayed_files(spark, tmp_path, inbox, model_arguments):
    requests = f"{tmp_path}/requests"
    replies = f"{tmp_path}/replies"
    main(["replay", inbox, requests, f"{tmp_path}/report"])
    main(
        [
            "serve",
            requests,
            replies,
            f"--state={tmp_path}/state",
            "--drain",
            *model_arguments,
        ]
    )
    [(body,)] = collect_sorted_tuples(FolderTopic(replies).read(spark), "body")
    assert float(json.loads(body)[0]["fas"]) == pytest.approx(29.04)
    skipped_df = StoredTable(spark, f"{tmp_path}/report/left_out").read()
    assert collect_sorted_tuples(skipped_df) == [("cut off.json",)]


def test_every_input_file_is_processed_or_reported(
    spark, tmp_path, model_arguments, capsys
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "empty.json").touch()
    names = [".b.json", "_a.json", "c.json._COPYING_"]
    for name in names:
        (input_dir / name).write_text(json.dumps([example_payload()]))

    def run_score_files():
        main(["score-files", str(input_dir), str(output_dir), *model_arguments])
        unanswered = collect_sorted_tuples(
            spark.read.parquet(f"{output_dir}/unanswered/current"), "file_name"
        )
        return (
            sorted(path.name for path in (output_dir / "replies").iterdir()),
            unanswered,
        )

    assert run_score_files() == (names, [("empty.json",)])
    main(["replay", str(input_dir), f"{tmp_path}/topic", str(output_dir)])
    published_df = FolderTopic(f"{tmp_path}/topic").read(spark, "file_name string")
    assert collect_sorted_tuples(published_df, "file_name") == [
        (name,) for name in names
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/left_out/current")
    ) == [("empty.json",)]

    (input_dir / "_a.json").write_text("[{")
    (input_dir / ".b.json").unlink()
    assert run_score_files() == (names[2:], [("_a.json",), ("empty.json",)])
    main(["outdated", str(output_dir)])
    assert capsys.readouterr().out.split() == [
        f"file:{output_dir}/_earlier-replies/v0000000001"
    ]


def test_score_files_infers_fields_from_feature_list_and_uses_current_age(
    spark, tmp_path
):
    distance = [{"dateTime": "2024-03-02", "value.km": 8, "value.mi": 5}]
    payload = example_payload(sleep=[sleep_log("2024-03-02", 0, timeInBed=400)])
    (tmp_path / "a.json").write_text(
        json.dumps([payload | {"activities-distance": distance}])
    )
    model_args = build_model_args(
        spark, adder("timeInBed", "distance_km_mean", "age"), tmp_path
    )
    main(["score-files", f"{tmp_path}/a.json", f"{tmp_path}/out", *model_args])
    (reply,) = json.loads((tmp_path / "out/replies/a.json").read_text())
    (current_year,) = spark.sql("SELECT year(current_date())").first()
    assert float(reply["fas"]) == 400 + 8 + current_year - 1990


def test_score_feeds_supports_only_landed_sleep_fields(spark, small_dir, tmp_path):
    episodes_model = adder(
        "levels_summary_deep_episodes", "levels.summary.rem.episodes"
    )
    model_args = build_model_args(spark, episodes_model, tmp_path / "held")
    main(["score-feeds", small_dir, f"{tmp_path}/out", *model_args])
    assert StoredTable(spark, f"{tmp_path}/out").read().where("fas > 0").count() > 0
    model_args = build_model_args(spark, adder("timeInBed"), tmp_path / "absent")
    with pytest.raises(ValueError, match="no fields for the features"):
        main(["score-feeds", small_dir, f"{tmp_path}/out", *model_args])


def test_score_listed_reports_features_missing_from_all_payloads(spark, tmp_path):
    payload = example_payload(sleep=[sleep_log("2024-03-02", 0, snores=3)])
    messages(spark, [payload]).write.parquet(f"{tmp_path}/in")
    model_args = build_model_args(spark, adder("snores", "snoring"), tmp_path)
    main(["score-listed", f"{tmp_path}/in", f"{tmp_path}/out", *model_args])
    scores_df = spark.read.parquet(f"{tmp_path}/out/scores/current")
    assert collect_sorted_tuples(scores_df, "n_complete", "status") == [
        (0, "insufficient_days")
    ]
    unseen_df = spark.read.parquet(f"{tmp_path}/out/unseen_features/current")
    assert collect_sorted_tuples(unseen_df) == [("sleep/snoring",)]


def test_starting_offset_applies_only_to_first_run(spark, tmp_path, model_arguments):
    requests = f"{tmp_path}/requests"
    replies = f"{tmp_path}/replies"
    serve_args = [
        "serve",
        requests,
        replies,
        f"--state={tmp_path}/state",
        "--drain",
        *model_arguments,
    ]
    for first_id, last_offset in ((0, "2"), (5, "8")):
        FolderTopic(requests).publish(
            messages(spark, *[[]] * 5, first_id=first_id), last_offset
        )
        main([*serve_args, "--partitions=2", "--position", "0", last_offset])
    processed_ids = collect_sorted_tuples(
        FolderTopic(replies).read(spark), "message_id"
    )
    assert processed_ids == [(message_id,) for message_id in (1, *range(3, 10))]


def test_score_messages(spark, data_dir, duck, tmp_path):
    input_path = table_path(data_dir, "topic_messages")
    main(
        [
            "score-messages",
            input_path,
            str(tmp_path),
            "--models",
            data_dir,
            "--age-year=2024",
        ]
    )
    scores_df = StoredTable(spark, f"{tmp_path}/scores").read()
    assert_same_rows(
        scores_df.drop("model_name"), duck.sql(messages_sql.NEURAL_RESULTS)
    )


def test_score_messages_backfills_date_range_from_archive(
    spark, tmp_path, model_arguments
):
    topic = f"{tmp_path}/topic"
    archive = f"{tmp_path}/archive"
    FolderTopic(topic).publish(
        messages(spark, *[[example_payload()]] * 72), "three days"
    )
    main(["archive", topic, archive, "--drain"])
    backfill_args = ["--archive", "--since=2024-03-09", "--until=2024-03-10"]
    main(
        [
            "score-messages",
            archive,
            f"{tmp_path}/again",
            *backfill_args,
            *model_arguments,
        ]
    )
    scores_df = StoredTable(spark, f"{tmp_path}/again/scores").read()
    assert collect_sorted_tuples(scores_df, "message_id", "status") == [
        (hour, "ok") for hour in range(24, 48)
    ]


def test_score_feeds(spark, data_dir, duck, tmp_path):
    model_args = ["--models", data_dir, "--model-name", "forest"]
    main(["score-feeds", data_dir, str(tmp_path), *model_args, "--age-year=2024"])
    expected = duck.sql(scores_sql.CURRENT_FOREST_SCORES).select(
        "userid, status, fas, latest_day"
    )
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected)


def test_query_and_show(spark, data_dir, duck, tmp_path, capsys):
    main(["query", "profile_bmi", data_dir, str(tmp_path)])
    result_df = StoredTable(spark, str(tmp_path)).read()
    assert_same_rows(result_df, duck.sql(feeds_sql.BODY_MASS_INDEXES))
    main(["show", str(tmp_path), "--rows", "1"])
    assert "bmi|" in capsys.readouterr().out


def test_streaming_query_checkpoints_to_state_dir(spark, data_dir, tmp_path):
    args = [data_dir, f"{tmp_path}/result", f"--state={tmp_path}/state"]
    for _ in range(2):
        main(["query", "stream_silent_wearers", *args])
    assert [path.name for path in tmp_path.glob("state/checkpoint/commits/[0-9]*")] == [
        "0"
    ]
    with pytest.raises(SystemExit, match="takes no output"):
        main(["query", "wear_gaps", *args])


def test_requires_exactly_one_model_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="either --models"):
        main(["score-files", str(tmp_path), str(tmp_path), "--scaler", "scaler.json"])
