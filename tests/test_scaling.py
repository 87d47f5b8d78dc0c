"""Tests for the query plan properties that keep jobs fast and safe on a cluster."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR
from railgauge.operators.lookups import lookup_trains
from railgauge.operators.mentions import find_observations_near_mentions
from railgauge.operators.timeline import add_lookback_columns
from railgauge.plans.catalog import get_all_queries
from railgauge.schemas import REQUESTS
from railgauge.session import (
    cleaning_up,
    materialize,
    get_shared_folder,
    run_concurrently,
)
from railgauge.sources.files import StoragePath
from tests.support import (
    assert_rows_equal,
    jan_time,
    get_query_plan,
    settings,
    run_reference_query,
)

# Queries that join a fact table with another input that also grows with data volume.
GROWING_JOINS = [
    "integrated_hourly",
    "train_snapshots",
    "rain_increment",
    "enrich_arrivals",
    "posts_matched_to_trains",
    "train_rain_sensitivity",
    "fill_missing_rain",
    "hashtag_pairs",
]

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", GROWING_JOINS)
def test_joins_work_with_broadcast_disabled(spark, awkward_dir, nothing_is_small, name):
    result_df = get_all_queries()[name](spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian|EvalPython", get_query_plan(result_df))
    assert_rows_equal(result_df, run_reference_query(name, awkward_dir))


def test_train_lookup_uses_skew_join_for_hot_key(spark, awkward, nothing_is_small):
    train_number = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    poll_ts = F.lit(awkward.responses.first()["poll_ts"])
    skewed_df = spark.range(60_000, numPartitions=8).select(
        "id", poll_ts, train_number, F.lit("S1")
    )
    requests_df = materialize(skewed_df.toDF(*REQUESTS.names))
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = lookup_trains(requests_df, awkward.responses).select(
            "request_id", "outcome"
        )
        assert len(result_df.collect()) == 60_000
    assert re.search(
        r"Join\(skew=true\).*id_origine", get_query_plan(result_df, "simple")
    )


def test_mention_matching_uses_skew_join_for_hot_key(spark, nothing_is_small):
    train_number = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    ids_df = spark.range(60_000, numPartitions=8)
    # Spark detects skew from compressed sizes, so the IDs must compress as poorly as real ones.
    post_id = F.xxhash64("id").cast("string")
    mentions_df = ids_df.select(post_id, train_number, F.lit(jan_time("08 10:00")))
    mentions_df = mentions_df.toDF("id", "numero", "created_at")
    observations_df = ids_df.select("id", F.lit(jan_time("08 09:00")), F.lit(9))
    observations_df = observations_df.toDF("numero", "data_rilevazione", "ritardo")
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = find_observations_near_mentions(
            materialize(mentions_df), materialize(observations_df)
        )
        assert len(result_df.collect()) == 60_000
    assert re.search(r"Join\(skew=true\).*slot", get_query_plan(result_df, "simple"))


@pytest.mark.parametrize(
    "name, shuffles", [("train_runs", 2), ("delay_jumps", 1), ("sensor_quality", 3)]
)
def test_raw_rows_are_aggregated_before_first_shuffle(
    spark, awkward_dir, name, shuffles
):
    plan = get_query_plan(get_all_queries()[name](spark, awkward_dir), "simple")
    shuffle_keys = re.findall(r"Exchange \w+\((.*)", plan)
    assert len(shuffle_keys) == shuffles and not re.search(
        "data_rilevazione|data_ora", " ".join(shuffle_keys)
    )


def test_integrated_hourly_scans_each_source_once_and_prunes_string_columns(
    spark, awkward_dir
):
    plan = get_query_plan(get_all_queries()["integrated_hourly"](spark, awkward_dir))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert len(read_schemas) == 4 and not any(
        "string" in schema for schema in read_schemas
    )


def test_empty_and_failed_board_filters_are_pushed_down(spark, awkward_dir):
    plan = get_query_plan(get_all_queries()["board_sightings"](spark, awkward_dir))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "EqualTo(status,200)" in pushed_filters
        and "Not(EqualTo(body,[]))" in pushed_filters
    )
    assert plan.count('{"values":[') == 1, "the body is parsed more than once"


@pytest.mark.parametrize("name", ["worst_trains_per_origin", "daily_top_hashtags"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    plan = get_query_plan(get_all_queries()[name](spark, awkward_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_lookback_splits_hot_key_without_losing_history(spark):
    minutes_df = spark.range(10_000).select(
        F.lit("hot").alias("key"),
        "id",
        F.timestamp_seconds(F.col("id") * 60).alias("time"),
    )

    def build_columns(window):
        id_one_hour_ago = F.lag("id", 60).over(window.orderBy("time"))
        return {"rows": F.count("*").over(window), "past": id_one_hour_ago}

    result_df = add_lookback_columns(minutes_df, ["key"], "time", HOUR, build_columns)
    assert result_df.agg(F.max("rows")).first()[0] == 9 * 60
    expected = [(n, n - 60 if n >= 60 else None) for n in range(10_000)]
    assert_rows_equal(result_df.select("id", "past"), expected)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cleanup_removes_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with cleaning_up():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    assert not any(
        StoragePath.of(spark, path).exists() for path in scoped_df.inputFiles()
    )
    assert outer_df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
