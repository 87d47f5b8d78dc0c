"""Tests that rerunning a monitor after a correction matches a fresh run on the corrected data.

All posts are synthetic.
"""

from __future__ import annotations

from unittest import mock

from railgauge import schemas
from railgauge.jobs import maintenance
from railgauge.sources.table import Table
from railgauge.sources.warehouse import OBSERVATIONS, POSTS, READINGS
from railgauge.streaming import alerts, gauges, hourly, monitors
from tests.support import assert_rows_equal, jan_time, mm, jan_date


def test_reflagged_posts_are_removed_from_bursts_and_confirmed_complaints(
    frame, warehouse
):
    def run_monitors():
        monitors.follow_complaint_bursts(warehouse).awaitTermination()
        monitors.follow_confirmed_complaints(warehouse).awaitTermination()
        bursts_df = (
            warehouse.table(alerts.COMPLAINT_BURSTS)
            .read()
            .select("posts", "complaints")
        )
        confirmed_df = warehouse.table(alerts.CONFIRMED_COMPLAINTS).read()
        return bursts_df.collect(), sorted(row.id for row in confirmed_df.collect())

    texts_by_time = {"08 10:05": "confermo treno 1", "08 18:05": "fermo il treno 1"}
    posts = [
        (f"{text[0]}{n}", text, None, None, [], 1, jan_time(time))
        for time, text in texts_by_time.items()
        for n in range(5)
    ]
    observations = [
        (1, None, 9, jan_time("08 09:00")),
        (1, None, 9, jan_time("08 16:50")),
    ]
    warehouse.table(POSTS).append(frame(schemas.POSTS, posts))
    warehouse.table(OBSERVATIONS).append(frame(schemas.OBSERVATIONS, observations))
    assert run_monitors() == ([(5, 5)] * 12, [post[0] for post in posts])
    maintenance.reflag_complaints(warehouse)
    assert run_monitors() == ([(5, 5)] * 6, [post[0] for post in posts[5:]])


def test_revised_readings_shrink_split_and_delete_rain_spells(frame, warehouse):
    sensors_df = frame(schemas.SENSORS, [(1, "MI"), (2, "BG")])

    def run_monitor():
        monitors.follow_rain_spells(sensors_df, warehouse).awaitTermination()
        spells_df = warehouse.table(gauges.RAIN_SPELLS).read()
        return spells_df.select("id_sensore", "spell_start", "total_mm")

    reading_keys = [(1, "08 22:30"), (1, "08 23:30"), (1, "09 00:30"), (2, "08 12:00")]
    readings_df = frame(
        schemas.READINGS,
        [(sensor_id, jan_time(time), mm(9)) for sensor_id, time in reading_keys],
    )
    warehouse.table(READINGS).append(readings_df)
    assert_rows_equal(
        run_monitor(), [(1, jan_time("08 22:30"), 27.0), (2, jan_time("08 12:00"), 9.0)]
    )

    revisions = [(1, "10:30", 1), (1, "11:30", 0), (2, "12:00", 0)]
    feed_rows = [
        (
            jan_time("09 11:00"),
            sensor_id,
            f"08/01/2024 {time}:00 PM",
            mm(value),
            "ok",
            4,
        )
        for sensor_id, time, value in revisions
    ]
    maintenance.merge_late_readings(
        frame(schemas.SENSOR_FEED, feed_rows), sensors_df, warehouse
    )
    assert_rows_equal(
        run_monitor(), [(1, jan_time("08 22:30"), 1.0), (1, jan_time("09 00:30"), 9.0)]
    )


def test_late_reading_scans_only_partitions_of_its_rain_spell(frame, warehouse):
    sensors_df = frame(schemas.SENSORS, [(1, "MI")])
    readings_table = warehouse.table(READINGS)

    def append_and_refresh(times):
        appended_df = readings_table.append(
            frame(schemas.READINGS, [(1, jan_time(time), mm(1)) for time in times])
        )
        gauges.refresh_rain_spells(appended_df, readings_table, sensors_df, warehouse)

    long_spell_times = [f"11 {hour:02}:10" for hour in range(24)] + ["12 00:10"]
    append_and_refresh(["09 12:00", *long_spell_times, "13 12:00", "20 12:00"])
    with mock.patch.object(
        Table, "_files", autospec=True, side_effect=Table._files
    ) as files_spy:
        append_and_refresh(["10 23:30"])
    scanned_days = {day for call in files_spy.call_args_list for day in call.args[1]}
    assert scanned_days == {jan_date(10), jan_date(11), jan_date(12)}
    spells_df = warehouse.table(gauges.RAIN_SPELLS).read()
    assert sorted(row.readings for row in spells_df.collect()) == [1, 1, 1, 26]


def test_compacted_files_are_not_double_counted(frame, warehouse):
    def append_observations(delay):
        rows = [(1, None, delay, jan_time(time)) for time in ("08 09:00", "09 09:00")]
        warehouse.table(OBSERVATIONS).append(frame(schemas.OBSERVATIONS, rows))

    append_observations(0)
    monitors.follow_hourly_delay(warehouse).awaitTermination()
    append_observations(12)
    maintenance.merge_small_files(warehouse)
    monitors.follow_hourly_delay(warehouse).awaitTermination()
    expected = [(jan_time(hour), 6.0, 6, 1) for hour in ("08 10:00", "09 10:00")]
    assert_rows_equal(warehouse.table(hourly.LIVE_HOURLY_DELAY).read(), expected)
