"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests import builders
from wearily.catalog import RATE_AGGREGATIONS
from wearily.frames import salted_join, spread
from wearily.operators.activity import ID_BLOCK_BITS, deduplicate_samples
from wearily.operators.json_paths import profile_json_fields
from wearily.operators.resample import resample_daily, value_columns
from wearily.plans import feeds, messages, monitoring, scores, training
from wearily.sources.merged import MergedTable, partition_by_wearer
from wearily.sources.tables import table_path

LAZY_QUERIES = [
    feeds.align_daily,
    feeds.densify_calendar,
    scores.merge_outcomes,
    scores.point_in_time_scores,
    scores.explain_scores,
    monitoring.compare_models,
    monitoring.feature_coverage,
    monitoring.window_parameter_sweep,
    monitoring.weekly_fatigue_trend,
    monitoring.approx_active_wearers,
    monitoring.approx_heart_rate_ranges,
    training.evaluate_models,
]


def get_executed_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_no_cross_join_forced_broadcast_or_global_window(
    as_on_a_cluster, data_dir, query
):
    plan = get_executed_plan(query(as_on_a_cluster, data_dir))
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        messages.format_results,
        messages.message_daily_features,
        messages.unnest_activity_series,
        messages.flatten_sleep_levels,
    ],
    ids=lambda query: query.__name__,
)
def test_messages_are_parsed_and_cast_once_without_shuffle(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert len(re.findall(r"parseJson\([^#]*body#", plan)) == 1
    assert plan.count("transform_values(") == 1
    assert plan.count("ArrowEvalPython") <= 1
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [messages.flatten_sleep_levels, messages.payload_field_census],
    ids=lambda query: query.__name__,
)
def test_schemaless_json_is_traversed_without_python_udfs(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert len(re.findall(r"parseJson\([^#]*body#", plan)) == 1
    assert not re.search("Python|Arrow", plan)


def test_json_profiling_generates_rows_per_field_not_per_value(spark):
    feed = builders.samples(*(("2024-03-01", n) for n in range(500)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        field_stats_df = profile_json_fields(builders.messages(spark, [{"feed": feed}]))
        assert sorted(row["n_values"] for row in field_stats_df.collect()) == [
            1,
            500,
            500,
            500,
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    plan_node = field_stats_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 2 * 4


def test_daily_features_avoid_redundant_lookups(spark, data_dir):
    plan = get_executed_plan(messages.message_daily_features(spark, data_dir))
    assert plan.count('["deep"]["minutes"]') == 1
    # The five totals, heart and sleep each need only the first reading per day.
    assert plan.count("array_position(") == 7


def test_day_ranking_uses_window_group_limit_for_multiple_models(spark, data_dir):
    assert "WindowGroupLimit" in get_executed_plan(
        scores.merge_outcomes(spark, data_dir)
    )


def test_scoring_prunes_unused_feeds_and_columns(spark, data_dir):
    linear_plan = get_executed_plan(scores.score_linear(spark, data_dir))
    assert "EqualTo(feed,activities-calories)" in linear_plan
    assert "EqualTo(feed,activities-steps)" in linear_plan
    assert not re.search("heart_days|sleep_logs|Python", linear_plan)
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            get_executed_plan(scores.score_neural(spark, data_dir)),
        )
    )
    assert (
        "deep:struct<minutes:int>" in read_schemas and "struct<bpm:int>" in read_schemas
    )
    assert not re.search("stages|clock|episodes|rem:|efficiency", read_schemas)


def test_calendar_profile_and_windows_reuse_wearer_partitioning(
    as_on_a_cluster, data_dir
):
    plan = get_executed_plan(scores.window_eligibility(as_on_a_cluster, data_dir))
    # One shuffle each for the daily rows, the profiles and the wearer list.
    assert len(re.findall(r"hashpartitioning\(userid#\d+, \d+\)", plan)) == 3
    assert not re.search(r"hashpartitioning\([^)]*model_name", plan)
    # One shuffle each for rates, totals, heart and sleep; aligning them adds none.
    assert len(re.findall(r"hashpartitioning\(userid#\d+, day#\d+, \d+\)", plan)) == 4


def test_wearer_lookup_is_pushed_down_to_delta_scan(spark, tmp_path):
    wearers_df = spark.range(100).selectExpr("string(id) AS userid")
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.distinct(), partition_by_wearer()
    )
    table.merge(wearers_df)
    result_df = table.read(wearers_df.where("userid = '7'"))
    assert "EqualTo(_part," in get_executed_plan(result_df)
    assert result_df.collect() == [("7",)]


def test_incremental_load_avoids_redundant_shuffles_and_scans(
    spark, small_dir, monkeypatch
):
    plans = {}
    original_add_delta = MergedTable._add_delta

    def capture_plan_and_add_delta(table, df, *args):
        plans[table._folder.path.rpartition("/")[2]] = get_executed_plan(df)
        return original_add_delta(table, df, *args)

    monkeypatch.setattr(MergedTable, "_add_delta", capture_plan_and_add_delta)
    scores.rescore_changed_users(spark, small_dir, cuts=())
    # One shuffle each for rates, totals, heart and sleep; combining them adds none.
    assert (
        len(re.findall(r"hashpartitioning\(userid#\d+, day#\d+, \d+\)", plans["days"]))
        == 4
    )
    assert len(re.findall(r"FileScan.*/days/", plans["scores"])) == 1


def test_inputs_with_enough_partitions_are_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_skewed_day_is_distributed_across_partitions_and_deduplicated(as_on_a_cluster):
    count = 40 << ID_BLOCK_BITS
    samples_df = as_on_a_cluster.range(2 * count).selectExpr(
        f"least(id, {count - 1}) AS sample_id",
        "'shared' AS userid",
        "'activities-calories' AS feed",
        "'2024-03-01' AS date_time",
        "string(sample_id) AS reading",
    )
    deduped_df = deduplicate_samples(samples_df)
    assert max_partition_fraction(deduped_df) < 0.3
    daily_df = resample_daily(deduped_df, ["userid"], RATE_AGGREGATIONS).select(
        *value_columns("mean")
    )
    assert daily_df.collect() == [(count, (count - 1) / 2)]


def test_salted_join_distributes_hot_key(as_on_a_cluster):
    skewed_df = as_on_a_cluster.range(5000).withColumn("key", F.least("id", F.lit(100)))
    lookup_df = as_on_a_cluster.range(1, 200).selectExpr(
        "id AS key", "string(id) AS name"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
    assert max_partition_fraction(joined_df) < 0.2
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )


@pytest.fixture
def samples_twice(spark, tmp_path, monkeypatch):
    """Return a data directory of 1,500 synthetic samples, each stored twice, sized for 150 tasks."""
    monkeypatch.setattr(
        "wearily.operators.activity.SAMPLES_PER_TASK", 20, raising=False
    )
    spark.range(3000).selectExpr(
        "id % 1500 * 1000 AS sample_id",
        "'shared' AS userid",
        "'activities-steps' AS feed",
        "'2024-03-01' AS date_time",
        "'7' AS reading",
        "timestamp_ntz'2024-03-01 00:01:00' AS received_at",
    ).write.parquet(table_path(tmp_path, "activity_samples"))
    return str(tmp_path)


def assert_repartitioned_before_aggregation(df, num_partitions):
    _, first_shuffle = get_executed_plan(df).rsplit("Exchange ", 1)
    assert "Aggregate" not in first_shuffle
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    assert re.match(
        rf"hashpartitioning\(\S+, {num_partitions}\), REPARTITION_BY_NUM", first_shuffle
    )


def test_type_series_deduplicates_in_fixed_size_partitions(spark, samples_twice):
    typed_df = feeds.type_series(spark, samples_twice)
    assert_repartitioned_before_aggregation(typed_df, 150)
    assert get_executed_plan(typed_df).count("Exchange") == 1
    assert sorted(row["sample_id"] for row in typed_df.collect()) == list(
        range(0, 1_500_000, 1000)
    )


def test_arrival_delays_deduplicate_in_fixed_size_partitions(spark, samples_twice):
    delays_df = monitoring.approx_arrival_delays(spark, samples_twice)
    assert_repartitioned_before_aggregation(delays_df, 150)
    # One shuffle for the samples and one for the sketches.
    assert get_executed_plan(delays_df).count("Exchange") == 2
    assert delays_df.select("n_samples", "max_delay", "p50").collect() == [
        (1500, 60, 60)
    ]
