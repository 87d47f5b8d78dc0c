"""Tests for the core jobs on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import json

import pytest

from railgauge import schemas
from railgauge.operators import boards, lookups, punctuality, statuses
from railgauge.operators.integration import integrated_hourly
from tests.support import assert_rows_equal, jan_time, mm, jan_date

POLL_TS = jan_time("08 08:00:03")


@pytest.fixture
def observations(frame):
    rows = [
        (100, 2, "08 08:00"),
        (100, 3, "08 08:10"),
        (200, -2, "08 08:00"),
        (300, None, "08 08:00"),
        (400, 10, "08 08:50"),
        (100, -2, "08 23:40"),
        (100, -3, "08 23:50"),
        (100, 1, "09 10:00"),
        (500, 5, "13 09:00"),
        (600, 0, "14 09:00"),
        (600, 0, "14 09:10"),
        (600, 10, "14 09:20"),
    ]
    return frame(
        schemas.OBSERVATIONS,
        [
            (train_number, "S1", delay, jan_time(time))
            for train_number, delay, time in rows
        ],
    )


@pytest.fixture
def posts(frame):
    raw_posts = [
        ("#Trenord\tin RITARDO", "09:05:00"),
        ("Confermo: Trenord ok", "09:20:00"),
        ("Trenord puntuale", "09:59:59"),
        ("Trenord gua\nsto", "12:00:00"),
        ("bus in ritardo", "09:30:00"),
    ]
    payloads = [
        json.dumps(
            {"id_str": str(i), "text": text, "created_at": f"2024-01-08T{time}Z"}
        )
        for i, (text, time) in enumerate(raw_posts)
    ]
    lines_df = frame(
        schemas.STATUS_LINES, [(i, POLL_TS, line) for i, line in enumerate(payloads)]
    )
    return statuses.extract_tracked_posts(statuses.parse_statuses(lines_df))


@pytest.fixture
def sensors(frame):
    return frame(schemas.SENSORS, [(1, "MI"), (2, "BG")])


@pytest.fixture
def feed(frame):
    rows = [
        (1, "08/01/2024 09:00:00 AM", mm(0.2), "ok", 4),
        (1, "08/01/2024 09:10:00 AM", mm(0.4), "bad", 4),
        (2, "08/01/2024 09:00:00 AM", mm(1.8), "ok", 4),
        (2, "09/01/2024 12:10:00 AM", mm(0), "ok", 4),
        (1, "08/01/2024 09:20:00 AM", mm(5), "ok", 1),
        (9, "08/01/2024 09:00:00 AM", mm(5), "ok", 4),
        (1, "08/01/2024 12:00:00 AM", mm(5), "ok", 4),
    ]
    return frame(schemas.SENSOR_FEED, [(jan_time("09 11:00"), *row) for row in rows])


def make_responses_df(frame, calls):
    rows = [
        (i, endpoint, POLL_TS, station, train_number, origin, status, json.dumps(body))
        for i, (endpoint, station, train_number, origin, status, body) in enumerate(
            calls
        )
    ]
    return frame(schemas.RESPONSES, rows)


def test_posts_are_filtered_cleaned_and_flagged(posts):
    assert_rows_equal(
        posts.select("text", "hashtags", "user_name", "disagio"),
        [
            ("#Trenord in RITARDO", [], None, 1),
            ("Confermo: Trenord ok", [], None, 1),
            ("Trenord puntuale", [], None, 0),
            ("Trenord guasto", [], None, 1),
        ],
    )


def test_daily_punctuality_excludes_days_without_late_trains(observations):
    report_df = punctuality.compute_daily_punctuality(observations)
    assert_rows_equal(
        report_df.select(report_df.columns[:6]),
        [
            (jan_date(8), "Monday", 4, 1, 2516, 3),
            (jan_date(13), "Saturday", 1, 1, 2279, 0),
            (jan_date(14), "Sunday", 1, 1, 1898, 0),
        ],
    )


def test_daily_punctuality_with_keep_clean_days_and_custom_timetable(observations):
    timetable = punctuality.Timetable(weekday=2, saturday=4, sunday=1)
    assert_rows_equal(
        punctuality.compute_daily_punctuality(
            observations, timetable, keep_clean_days=True
        ),
        [
            (jan_date(8), "Monday", 4, 1, 0, 3, 75.0, 25.0, 0.0, 100.0),
            (jan_date(9), "Tuesday", 1, 0, 1, 1, 50.0, 0.0, 50.0, 50.0),
            (jan_date(13), "Saturday", 1, 1, 3, 0, 0.0, 25.0, 75.0, 25.0),
            (jan_date(14), "Sunday", 1, 1, 0, 0, 0.0, 100.0, 0.0, 100.0),
        ],
    )


def test_snapshots_drop_trains_with_any_other_operator_and_merge_columns_independently(
    frame,
):
    def make_board(*entries):
        field_names = ("numeroTreno", "codOrigine", "ritardo", "codiceCliente")
        return [dict(zip(field_names, entry)) for entry in entries]

    station_boards = [
        ("arrivi", "S2", make_board((400, "S4", 2, None))),
        ("partenze", "S2", make_board((100, "S1", 7, 63), (200, "S2", 1, 1))),
        ("arrivi", "S1", make_board((100, None, 4, 63))),
        (
            "partenze",
            "S1",
            make_board((100, None, 3, 63), (200, "S2", 0, 63), (300, "S3", None, 63)),
        ),
    ]
    responses_df = make_responses_df(
        frame,
        [
            (endpoint, station, None, None, 200, body)
            for endpoint, station, body in station_boards
        ],
    )
    expected = [(100, "S1", 3, POLL_TS), (300, "S3", None, POLL_TS)]
    assert_rows_equal(boards.train_snapshots(responses_df.repartition(4)), expected)

    sightings_df = boards.union_boards(
        boards.parse_departures(responses_df), boards.parse_arrivals(responses_df)
    )
    merged_df = boards.merge_sightings(
        boards.filter_operator_trains(boards.deduplicate_sightings(sightings_df))
    )
    assert_rows_equal(
        boards.add_poll_timestamp(merged_df.drop("poll_ts"), POLL_TS), expected
    )


def test_lookup_retries_once_and_only_after_not_found(frame):
    # Train number -> (requested origin, initial status, search status, status with the
    # resolved origin, expected outcome).
    cases = {
        1: ("S9", 200, 403, None, "ok"),
        2: (None, None, 200, 200, "ok"),
        3: ("S9", 204, 200, 200, "ok"),
        4: ("S9", 204, 200, 204, "not_found"),
        5: (None, None, 204, 200, "not_found"),
        6: ("S9", 403, 200, 200, "blocked"),
        7: ("S9", 500, 200, 200, "error"),
        8: ("S9", None, 200, 200, "error"),
        9: ("S9", 204, 403, 200, "blocked"),
        10: ("S9", 204, None, 200, "error"),
    }
    calls = []
    for train_number, (
        origin,
        initial_status,
        search_status,
        retry_status,
        _,
    ) in cases.items():
        calls += [
            (
                "andamentoTreno",
                None,
                train_number,
                origin,
                initial_status,
                {"ritardo": 1},
            ),
            (
                "cercaNumeroTreno",
                None,
                train_number,
                None,
                search_status,
                {"codLocOrig": "S1"},
            ),
            ("andamentoTreno", None, train_number, "S1", retry_status, {"ritardo": 2}),
        ]
    responses_df = make_responses_df(frame, [call for call in calls if call[4]])
    requests_df = frame(
        schemas.REQUESTS,
        [
            (train_number, POLL_TS, train_number, case[0])
            for train_number, case in cases.items()
        ],
    )
    expected_delays = {1: 1, 2: 2, 3: 2}
    assert_rows_equal(
        lookups.lookup_trains(requests_df, responses_df).select(
            "numero", "outcome", "ritardo"
        ),
        [
            (train_number, case[-1], expected_delays.get(train_number))
            for train_number, case in cases.items()
        ],
    )
