"""Boundary and tie-breaking tests for the reports, with hand-computed expected results."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from railgauge import schemas
from railgauge.operators import (
    associations,
    cancellations,
    journeys,
    lookups,
    posts,
    punctuality,
    rain,
    rain_effects,
    series,
)
from tests.support import assert_rows_equal, jan_time, mm, jan_date


@pytest.fixture
def observed(frame):
    """Return a factory that builds observations from (train number, time, delay) tuples."""
    return lambda rows: frame(
        schemas.OBSERVATIONS, [(n, "S1", d, jan_time(t)) for n, t, d in rows]
    )


@pytest.fixture
def hours(frame):
    """Return a factory for single-train hourly tables from (hour, delay, complaints, rainfall)."""

    def make_hourly_df(rows):
        hourly_rows = [
            (time, float(delay), delay, 1, n, 1.0, n, rainfall)
            for time, delay, n, rainfall in rows
        ]
        return frame(schemas.HOURLY, hourly_rows)

    return make_hourly_df


def test_delay_jump_requires_ten_minute_increase_within_thirty_minutes(observed):
    rows = [
        *[
            (1, "08 23:45", 0),
            (1, "08 23:55", None),
            (1, "09 00:15", 10),
            (1, "09 00:15", 2),
        ],
        *[(2, "08 09:00", 0), (2, "08 09:30:00.000001", 50)],
        *[(3, "08 09:00", 0), (3, "08 09:10", 9), (3, "08 09:20", 18)],
    ]
    jumps_df = journeys.delay_jumps(observed(rows))
    assert_rows_equal(
        jumps_df, [(1, jan_time("09 00:15"), 10, jan_time("08 23:45"), 0, 10)]
    )


def test_journey_session_spans_midnight_and_gap_of_exactly_one_hour(observed):
    rows = [
        (1, "08 22:30", None),
        (1, "08 23:30", 4),
        (1, "09 00:30", 2),
        (1, "09 01:30:01", None),
    ]
    assert_rows_equal(
        journeys.train_runs(observed(rows)),
        [
            (1, jan_time("08 22:30"), jan_time("09 00:30"), 3, 4, 2, 4),
            (1, jan_time("09 01:30:01"), jan_time("09 01:30:01"), 1, None, None, None),
        ],
    )


def test_detects_gap_for_single_empty_slot_but_not_at_midnight(observed):
    times = ["08 23:40", "08 23:59", "09 00:00", "09 00:20", "11 00:30"]
    rows = [*[(1, time, None) for time in times], (2, "09 00:29", 0)]
    assert_rows_equal(
        journeys.find_collection_gaps(observed(rows)),
        [
            (jan_time("09 00:10"), jan_time("09 00:20"), 1, 1, 2),
            (jan_time("09 00:30"), jan_time("11 00:30"), 288, 2, 1),
        ],
    )


def test_late_streak_skips_unobserved_days_and_ends_on_null_delay(observed):
    delay_by_day = {8: 5, 9: 12, 12: 7, 13: None, 14: 30, 15: 30}
    rows = [(1, f"{day:02} 08:00", delay) for day, delay in delay_by_day.items()]
    assert_rows_equal(
        punctuality.find_late_streaks(observed(rows)),
        [(1, jan_date(8), jan_date(12), 3, 12)],
    )


def test_train_observed_on_half_of_days_is_not_regular(observed):
    days_by_train = {1: [8, 9, 10], 2: [8, 11], 3: [13]}
    rows = [
        (train_number, f"{day:02} 08:00", None)
        for train_number, days in days_by_train.items()
        for day in days
    ]
    cancellations_df = cancellations.find_probable_cancellations(observed(rows))
    assert_rows_equal(cancellations_df, [(jan_date(11), 1, "weekday", 3, 4)])


def test_unpolled_slots_do_not_count_as_cancellations(observed):
    timetable = {
        1: ["08:00", "08:10"],
        2: ["08:20", "08:50"],
        3: ["08:00", "08:10", "08:20"],
    }
    train_slots = [(n, time) for n, times in timetable.items() for time in times]
    rows = [(n, f"{day:02} {time}", 0) for day in (8, 9, 10) for n, time in train_slots]
    # Train 2 has one atypical early run. Data is missing for the 11th and partial for the 12th.
    rows += [
        (2, "08 08:00", 0),
        (2, "08 08:10", 0),
        (1, "12 08:00", 0),
        (1, "12 08:19", 0),
    ]
    assert_rows_equal(
        cancellations.compute_daily_cancellations(observed(rows)),
        [(jan_date(day), 4, 3, 0, 0) for day in (8, 9, 10)]
        + [(jan_date(11), 0, 0, 0, 3), (jan_date(12), 2, 1, 1, 1)],
    )


def test_response_with_same_timestamp_as_state_refreshes_delay(frame, observed):
    states_df = lookups.build_train_states(
        observed([(1, "08 09:00", 2), (2, "08 09:00:01", 2)])
    )
    responses = [
        (
            n,
            "andamentoTreno",
            jan_time("08 09:00"),
            None,
            train_number,
            "S1",
            200,
            f'{{"ritardo": {delay}}}',
        )
        for n, (train_number, delay) in enumerate([(1, 9), (1, 7), (1, "null"), (2, 7)])
    ]
    refreshed_df = lookups.refresh_delays(
        states_df, frame(schemas.RESPONSES, responses)
    )
    assert_rows_equal(refreshed_df.select("numero", "ritardo"), [(1, 7), (2, 2)])


def test_imputation_falls_back_to_region_for_null_province(frame):
    sensors_df = frame(schemas.SENSORS, enumerate(["MI", "MI", None, None, "BG"]))
    values = [(0, 1), (0, 2), (1, -9999), (2, 6)]
    readings_df = frame(
        schemas.READINGS, [(n, jan_time("08 09:10"), mm(value)) for n, value in values]
    )
    assert_rows_equal(
        rain.fill_missing_rain(readings_df, sensors_df).drop("data_ora"),
        [
            (0, 2.0, "measured"),
            (1, 2.0, "province"),
            (2, 6.0, "measured"),
            (3, 4.0, "region"),
            (4, 4.0, "region"),
        ],
    )


def test_author_name_uses_latest_post_and_breaks_ties_by_max_string_id(frame):
    # Synthetic posts by a single author.
    author_posts = [
        ("10", "Ten", "08 09:00"),
        ("9", "Nine", "08 09:00"),
        ("11", None, "09 09:00"),
    ]
    rows = [
        (post_id, "", name, "Ada", [], 0, jan_time(time))
        for post_id, name, time in author_posts
    ]
    assert_rows_equal(
        posts.compute_author_activity(frame(schemas.POSTS, rows * 2)),
        [("ada", "Nine", 3, 0, 2, jan_time("08 09:00"), jan_time("09 09:00"), None)],
    )


def test_origin_regression_requires_thirty_points_and_varying_rainfall(frame):
    rainfall_rows = [(jan_time("08 08:00"), 0.1), (jan_time("08 09:00"), 2.1)]
    rainfall_df = frame("data_ora timestamp, mm_pioggia double", rainfall_rows)
    hours_by_origin = {
        "sloped": [8, 9] * 15,
        "flat": [8] * 30,
        "few": [8, 9] * 14 + [8, 10],
    }
    rows = [
        (train_number, origin, 3 if hour == 8 else 7, jan_time(f"08 {hour:02}"))
        for origin, train_hours in hours_by_origin.items()
        for train_number, hour in enumerate(train_hours)
    ]
    assert_rows_equal(
        rain_effects.fit_origin_rain_models(
            frame(schemas.OBSERVATIONS, rows), rainfall_df
        ),
        [("sloped", 30, 2.8, 2.0), ("flat", 30, None, None)],
    )


def test_rain_class_thresholds(hours):
    classes = {None: "unknown", -0.1: "unknown", 0.0: "dry", 2.4: "light", 2.5: "heavy"}
    rows = [
        (jan_time(f"08 0{hour}:00"), 1, 1, rainfall)
        for hour, rainfall in enumerate(classes)
    ]
    result_df = series.compute_delay_by_rain_class(hours(rows))
    assert_rows_equal(
        result_df.select("hour_of_day", "rain_class"), enumerate(classes.values())
    )


def test_disruption_requires_over_twice_median_delay_and_ends_at_missing_hour(hours):
    baseline_rows = [
        (jan_time(f"{day} 0{hour}:00"), 10, 0, 0.0)
        for day in (10, 11)
        for hour in range(6)
    ]
    delay_by_hour = {0: 20, 1: 21, 2: 30, 4: 40, 5: 10}
    rows = baseline_rows + [
        (jan_time(f"12 0{hour}:00"), delay, 1, -5.0)
        for hour, delay in delay_by_hour.items()
    ]
    assert_rows_equal(
        series.find_disruption_episodes(hours(rows)),
        [
            (jan_time("12 01:00"), jan_time("12 02:00"), 2, 51, 2, 30.0, None),
            (jan_time("12 04:00"), jan_time("12 04:00"), 1, 40, 1, 40.0, None),
        ],
    )


def test_lagged_correlation_recovers_known_lag_with_missing_hours(hours):
    rng = random.Random(5)
    delays = [rng.randrange(100) for _ in range(60)]
    rows = [
        (
            jan_time("08 00:00") + timedelta(hours=hour),
            delays[hour],
            delays[hour - 2],
            0.0,
        )
        for hour in range(2, 60)
        if hour % 7
    ]
    result = associations.compute_lagged_correlation(hours(rows)).dropna().collect()
    best = max(result, key=lambda row: row["pearson"])
    assert {row["leader"] for row in result} == {"somma_ritardi"}
    assert (best["lag_hours"], best["pearson"]) == (2, pytest.approx(1))
