"""Tests that compare each estimate with an exact brute-force result."""

from __future__ import annotations

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from railgauge import schemas
from railgauge.jobs.maintenance import store_train_sketches
from railgauge.operators import rain_effects, sketches
from railgauge.plans import estimates
from railgauge.sources import archive
from tests.awkward import START, awkward_tables
from tests.support import assert_rows_equal, jan_time, run_reference_query


def test_percentiles_are_within_rank_error(frame):
    rng = random.Random(1)
    delays = {
        "hub": [int(rng.paretovariate(0.8)) - 3 for _ in range(60_000)],
        "halt": [7],
    }
    rows = [
        (1, origin, delay, START)
        for origin, values in delays.items()
        for delay in values
    ]
    rows += [(1, None, 5, START), (1, "halt", None, START), (1, "idle", None, START)]
    result = sketches.approx_delay_percentiles(
        frame(schemas.OBSERVATIONS, rows)
    ).collect()

    assert {row["id_origine"]: row["observations"] for row in result} == {
        "hub": 60_000,
        "halt": 1,
    }
    for origin, count, *percentiles in result:
        sorted_delays = sorted(delays[origin])
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            assert value in sorted_delays
            assert (
                bisect.bisect_left(sorted_delays, value) <= (quantile + 0.001) * count
            )
            assert (
                bisect.bisect_right(sorted_delays, value) >= (quantile - 0.001) * count
            )


def test_incremental_daily_sketches_roll_up_to_weeks_and_months(awkward, warehouse):
    is_first_batch = F.col("data_rilevazione") < START + timedelta(days=3)
    store_train_sketches(awkward.observations.filter(is_first_batch), warehouse)
    sketches_df = store_train_sketches(
        awkward.observations.filter(~is_first_batch), warehouse
    )

    trains_by_period = defaultdict(list)
    for train_number, _, _, time in awkward_tables()[archive.OBSERVATIONS]:
        day = time.date()
        trains_by_period["day", day].append(train_number)
        trains_by_period["week", day - timedelta(days=day.weekday())].append(
            train_number
        )
        trains_by_period["month", day.replace(day=1)].append(train_number)
    assert_rows_equal(
        sketches.approx_distinct_trains(sketches_df),
        [
            (*period, len(trains), len(set(trains)))
            for period, trains in trains_by_period.items()
        ],
    )


def test_large_distinct_count_is_accurate_and_ignores_duplicates_and_order(spark):
    def estimate_monthly_count(observations_df):
        periods_df = sketches.approx_distinct_trains(
            sketches.build_daily_train_sketches(observations_df)
        )
        return periods_df.filter(F.col("grain") == "month").first()["num_treni"]

    def make_observations(start, end, time):
        return (
            spark.range(start, end)
            .toDF("numero")
            .withColumn("data_rilevazione", F.lit(time))
        )

    two_days_df = make_observations(0, 200_000, jan_time("08 09:00")).union(
        make_observations(100_000, 300_000, jan_time("09 09:00"))
    )
    estimate = estimate_monthly_count(two_days_df)
    assert estimate == pytest.approx(300_000, rel=0.03)
    assert (
        estimate_monthly_count(two_days_df.union(two_days_df).repartition(3))
        == estimate
    )


def test_counts_distinct_authors_per_day_and_rolling_week(frame):
    later_post = ("x", "", None, "BOT", [], 1, START + timedelta(days=9))
    posts = [*awkward_tables()[archive.POSTS], later_post]
    authors_by_day = defaultdict(set)
    for _, _, _, handle, _, complaint_flag, time in posts:
        if complaint_flag == 1 and handle is not None:
            authors_by_day[time.date()].add(handle.lower())

    def get_rolling_week_authors(day):
        return set().union(
            *[authors_by_day.get(day - timedelta(days=n), ()) for n in range(7)]
        )

    assert_rows_equal(
        sketches.approx_complaining_authors(frame(schemas.POSTS, posts)),
        [
            (day, len(handles), len(get_rolling_week_authors(day)))
            for day, handles in authors_by_day.items()
        ],
    )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(frame):
    tags = [f"rare{n}" for n in range(40_000)] + ["Top", "top"] * 4_630 + ["edge"] * 500
    tags += ["below"] * 240
    random.Random(2).shuffle(tags)
    rows = [
        (str(n), "", None, None, [*tags[n::500], None], 1, START) for n in range(500)
    ]
    rows += [("praise", "", None, None, ["calm"] * 5_000, 0, START)]
    result = sketches.approx_frequent_hashtags(frame(schemas.POSTS, rows)).collect()

    exact_counts = Counter(tag.lower() for tag in tags)
    assert {row["tag"] for row in result} == {"top", "edge"}
    for tag, uses, total_uses in result:
        assert total_uses == 50_000 and abs(uses - exact_counts[tag]) <= 50


def test_rain_effect_confidence_interval_matches_reference_bootstrap(spark, sample_dir):
    rainfall_by_hour = dict(run_reference_query("hourly_rainfall", sample_dir))
    totals_by_day = defaultdict(lambda: np.zeros((2, 2)))
    for hour, _, _, delay in run_reference_query("train_hourly_delay", sample_dir):
        rainfall = rainfall_by_hour.get(hour + timedelta(hours=1))
        if delay is not None and rainfall is not None and rainfall >= 0:
            totals_by_day[hour.date()][int(rainfall > 0)] += (1, delay)
    totals = np.array(list(totals_by_day.values()))

    def compute_extra_delay(sums):
        means = sums[..., 1] / sums[..., 0]
        return means[..., 1] - means[..., 0]

    resample_indices = np.random.default_rng(3).integers(
        len(totals), size=(50_000, len(totals))
    )
    low, high = np.quantile(
        compute_extra_delay(totals[resample_indices].sum(axis=1)), [0.025, 0.975]
    )
    (row,) = estimates.bootstrap_rain_effect(spark, sample_dir).collect()
    assert [row["dry_hours"], row["wet_hours"]] == list(totals.sum(axis=0)[:, 0])
    assert row["extra_delay"] == pytest.approx(compute_extra_delay(totals.sum(axis=0)))
    assert [row["ci_low"], row["ci_high"]] == pytest.approx(
        [low, high], abs=0.05 * (high - low)
    )
    assert estimates.bootstrap_rain_effect(spark, sample_dir).collect() == [row]


@pytest.mark.parametrize("fallen, counts", [([0.0], (0, 1)), ([], (0, 0))])
def test_rain_effect_is_null_without_wet_hours(frame, fallen, counts):
    observations_df = frame(schemas.OBSERVATIONS, [(1, None, 3, START)])
    rainfall_df = frame(
        "data_ora timestamp, mm_pioggia double", [(START, value) for value in fallen]
    )
    effect_df = rain_effects.bootstrap_rain_effect(observations_df, rainfall_df)
    assert_rows_equal(effect_df, [(*counts, None, None, None)])


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_delay_percentiles,
        estimates.approx_distinct_trains,
        estimates.approx_complaining_authors,
        estimates.approx_frequent_hashtags,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])
