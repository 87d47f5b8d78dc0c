"""Test that streaming output matches the batch result regardless of batch boundaries or restarts.

The edge-case tables (``awkward_tables``) are shuffled, so every micro-batch after the first
consists of late-arriving rows and duplicates.
"""

from __future__ import annotations

import csv
import json
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from railgauge import schemas
from railgauge.operators.boards import regional_stations
from railgauge.sources import warehouse as layouts
from railgauge.sources.archive import (
    OBSERVATIONS,
    POSTS,
    READINGS,
    RESPONSES,
    SENSOR_FEED,
    STATUS_LINES,
    Archive,
)
from railgauge.sources.csv_files import SENSOR_HEADER, stream_sensor_csv
from railgauge.sources.documents import stream_status_files
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming import alerts, gauges, hourly, loads, service
from tests.awkward import awkward_tables
from tests.support import (
    assert_rows_equal,
    jan_time,
    append_archive_file,
    mm,
    jan_date,
    run_reference_query,
)


@pytest.fixture
def landing(spark, tmp_path):
    """Return an initially empty landing archive."""
    return Archive(spark, tmp_path / "landing")


@contextmanager
def killed_before_commit():
    """Inject and expect a failure between batch write and commit, forcing a replay on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def run_two_batches_with_replay(start_query, write_input_batch):
    """Run the stream after writing each of two input batches, then replay the second batch."""
    write_input_batch(0)
    start_query().awaitTermination()
    write_input_batch(1)
    with killed_before_commit():
        start_query().awaitTermination()
    start_query().awaitTermination()


def run_stream_over_tables(start_query, landing, tables, *args):
    def write_input_batch(batch_index):
        for table in tables:
            append_archive_file(
                landing.folder, table, awkward_tables()[table][batch_index::2]
            )

    run_two_batches_with_replay(
        lambda: start_query(*map(landing.stream, tables), *args), write_input_batch
    )


LIVE_TABLES = {
    "stream_hourly_delay": (
        hourly.track_hourly_delay,
        [OBSERVATIONS],
        hourly.LIVE_HOURLY_DELAY,
    ),
    "stream_hourly_complaints": (
        hourly.track_hourly_complaints,
        [STATUS_LINES],
        hourly.LIVE_HOURLY_COMPLAINTS,
    ),
    "stream_integrated_hourly": (
        hourly.track_integrated_hourly,
        [OBSERVATIONS, POSTS, READINGS],
        hourly.LIVE_HOURLY,
    ),
    "stream_late_train_alerts": (
        alerts.alert_late_trains,
        [OBSERVATIONS],
        alerts.LATE_TRAIN_ALERTS,
    ),
    "stream_complaint_bursts": (
        alerts.track_complaint_bursts,
        [POSTS],
        alerts.COMPLAINT_BURSTS,
    ),
    "stream_complaints_about_late_trains": (
        alerts.confirm_complaints,
        [POSTS, OBSERVATIONS],
        alerts.CONFIRMED_COMPLAINTS,
    ),
    "stream_rain_spells": (gauges.track_rain_spells, [READINGS], gauges.RAIN_SPELLS),
    "stream_service_health": (
        service.watch_service_health,
        [RESPONSES],
        service.SERVICE_HEALTH,
    ),
}


@pytest.mark.parametrize("query", LIVE_TABLES)
def test_live_table_matches_batch_result(landing, awkward, warehouse, query):
    start_query, tables, layout = LIVE_TABLES[query]
    static_dfs = [awkward.sensors] if READINGS in tables else []
    run_stream_over_tables(start_query, landing, tables, *static_dfs, warehouse)
    assert_rows_equal(
        warehouse.table(layout).read(), run_reference_query(query, awkward.folder)
    )


def test_ingest_posts_picks_up_new_files_while_running(spark, tmp_path, warehouse):
    (tmp_path / "lines").mkdir()
    lines_df = stream_status_files(spark, str(tmp_path / "lines"))
    query = loads.ingest_posts(
        lines_df, warehouse, terms=["Metro"], every="100 milliseconds"
    )
    try:
        for i, text in enumerate(["metro guasta", "trenord"]):
            # Rename the synthetic status into place so the stream never reads a partial file.
            status = {
                "id_str": str(i),
                "text": text,
                "created_at": "2024-01-08T09:00:00Z",
            }
            (tmp_path / "next").write_text(json.dumps(status))
            (tmp_path / "next").rename(tmp_path / "lines" / f"{i}.jsonl")
            query.processAllAvailable()
    finally:
        query.stop()
    posts_df = warehouse.table(layouts.POSTS).read()
    assert_rows_equal(posts_df.select("text", "disagio"), [("metro guasta", 1)])


def test_ingest_trains_loads_each_poll_exactly_once(landing, awkward, warehouse):
    responses = awkward_tables()[RESPONSES]
    poll_times = sorted({row[2] for row in responses})
    stations_df = regional_stations(awkward.stations, awkward.polling_list)

    def write_polls(batch_index):
        append_archive_file(
            landing.folder,
            RESPONSES,
            [row for row in responses if row[2] in poll_times[batch_index::2]],
        )

    run_two_batches_with_replay(
        lambda: loads.ingest_trains(landing.stream(RESPONSES), stations_df, warehouse),
        write_polls,
    )
    loaded_table, rejected_table = map(
        warehouse.table, [layouts.OBSERVATIONS, layouts.REJECTED_BOARDS]
    )
    assert_rows_equal(
        loaded_table.read(),
        run_reference_query("stream_train_snapshots", awkward.folder),
    )
    assert_rows_equal(
        rejected_table.read(), run_reference_query("unusable_boards", awkward.folder)
    )


def test_ingest_rain_advances_high_water_mark_across_batches(spark, tmp_path, awkward):
    feed_rows = awkward_tables()[SENSOR_FEED]
    download_dir = tmp_path / "downloads"
    download_times = sorted({row[0] for row in feed_rows})
    warehouse = Warehouse(spark, tmp_path / "warehouse", awkward)
    download_dir.mkdir()

    def write_downloads(batch_index):
        for time in download_times[1:] if batch_index else download_times[:1]:
            with open(
                download_dir / f"{time:%Y%m%dT%H%M%S}.csv", "w", newline=""
            ) as file:
                rows = [row[1:] for row in feed_rows if row[0] == time]
                csv.writer(file).writerows([SENSOR_HEADER, *rows])

    def start_query():
        return loads.ingest_rain(
            stream_sensor_csv(spark, str(download_dir)), awkward.sensors, warehouse
        )

    run_two_batches_with_replay(start_query, write_downloads)
    appended_df = warehouse.table(layouts.READINGS).read_appended()
    assert_rows_equal(
        appended_df, run_reference_query("stream_rain_increments", awkward.folder)
    )
    rejected_df = warehouse.table(layouts.REJECTED_READINGS).read()
    assert rejected_df.count() == len(
        run_reference_query("unreadable_readings", awkward.folder)
    )


def test_ingest_rain_fails_on_swapped_csv_columns(spark, tmp_path, awkward, warehouse):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "20240108T110000.csv").write_text(
        "IdSensore,Data,idOperatore,Stato,Valore\n1,08/01/2024 09:00:00 AM,1,ok,4\n"
    )
    feed_df = stream_sensor_csv(spark, str(tmp_path / "downloads"))
    with pytest.raises(StreamingQueryException, match="header"):
        loads.ingest_rain(feed_df, awkward.sensors, warehouse).awaitTermination()
    assert_rows_equal(warehouse.table(layouts.READINGS).read(), [])


def test_alert_is_emitted_immediately_and_corrected_by_out_of_order_row(
    landing, warehouse
):
    def run_batch(*observations):
        append_archive_file(
            landing.folder,
            OBSERVATIONS,
            [(1, None, delay, jan_time(time)) for time, delay in observations],
        )
        alerts.alert_late_trains(
            landing.stream(OBSERVATIONS), warehouse
        ).awaitTermination()
        return warehouse.table(alerts.LATE_TRAIN_ALERTS).read()

    assert_rows_equal(
        run_batch(("08 08:00", 9), ("08 09:00", 12)),
        [(jan_date(8), 1, jan_time("08 09:00"), 12)],
    )
    assert_rows_equal(
        run_batch(("08 08:30", 10), ("08 10:00", 40)),
        [(jan_date(8), 1, jan_time("08 08:30"), 10)],
    )


def test_late_reading_merges_rain_spells_across_midnight(frame, landing, warehouse):
    def run_batch(*times):
        append_archive_file(
            landing.folder, READINGS, [(1, jan_time(time), mm(1)) for time in times]
        )
        sensors_df = frame(schemas.SENSORS, [(1, "MI")])
        gauges.track_rain_spells(
            landing.stream(READINGS), sensors_df, warehouse
        ).awaitTermination()
        spells_df = warehouse.table(gauges.RAIN_SPELLS).read()
        return spells_df.select("spell_start", "spell_end", "readings")

    evening = ["08 20:30", "08 21:30", "08 22:30"]
    night = ["09 00:30", "09 01:30", "09 02:30"]
    assert run_batch(*evening, *night).count() == 2
    assert_rows_equal(
        run_batch("08 23:30"), [(jan_time("08 20:30"), jan_time("09 02:30"), 7)]
    )


def test_silent_sensor_is_cleared_when_reporting_resumes(frame, landing, warehouse):
    def run_batch(*readings):
        append_archive_file(
            landing.folder,
            READINGS,
            [(sensor_id, jan_time(time), None) for sensor_id, time in readings],
        )
        sensors_df = frame(schemas.SENSORS, [(1, "MI"), (2, None), (3, "BG")])
        gauges.monitor_silent_sensors(
            landing.stream(READINGS), sensors_df, warehouse
        ).awaitTermination()
        return gauges.read_silent_sensors(warehouse).select(
            "id_sensore", "silent_seconds"
        )

    assert_rows_equal(
        run_batch((1, "08 08:59"), (2, "08 09:00"), (99, "08 12:00")),
        [(1, 10860), (3, None)],
    )
    assert_rows_equal(run_batch((1, "08 13:00"), (3, "08 12:00")), [(2, 14400)])


def test_service_health_counts_responses_arriving_weeks_late(landing, warehouse):
    def run_batch(*calls):
        rows = [
            (0, "arrivi", jan_time(time), "S1", None, None, status, None)
            for time, status in calls
        ]
        append_archive_file(landing.folder, RESPONSES, rows)
        service.watch_service_health(
            landing.stream(RESPONSES), warehouse
        ).awaitTermination()
        first_hour = (
            warehouse.table(service.SERVICE_HEALTH).read().orderBy("data_ora").first()
        )
        return first_hour["responses"], first_hour["failure_share"]

    assert run_batch(("08 08:00", 200), ("08 20:00", 200)) == (1, 0.0)
    assert run_batch(("08 08:10", 403), ("30 08:00", 200)) == (2, 0.5)
    assert run_batch(("08 08:20", 403)) == (3, 2 / 3)


def test_stream_reads_late_arriving_file_with_epoch_mtime(landing, warehouse):
    append_archive_file(
        landing.folder, OBSERVATIONS, [(1, None, 3, jan_time("08 09:00"))]
    )
    query = hourly.track_hourly_delay(
        landing.stream(OBSERVATIONS), warehouse, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_archive_file(
            warehouse.path("aside"), OBSERVATIONS, [(1, None, 3, jan_time("07 09:00"))]
        )
        (backdated_file,) = Path(warehouse.path("aside")).glob("*/*.parquet")
        os.utime(backdated_file, (0, 0))
        backdated_file.rename(Path(landing.path(OBSERVATIONS)) / backdated_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table(hourly.LIVE_HOURLY_DELAY).read().count() == 2
