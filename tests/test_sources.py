"""Tests for the file formats and stores used as sources and sinks."""

from __future__ import annotations

import gzip

import pytest

from railgauge import schemas
from railgauge.sources import csv_files, documents
from tests.support import assert_rows_equal, jan_time, mm

HOURLY_ROWS = [
    (jan_time("08 10:00"), None, None, 1, 0, 0.0, 0, None),
    (jan_time("08 09:00"), -3.67, 2**53 + 1, 4, 2, 0.67, 3, 1.2),
]
READING_ROWS = [
    (1, jan_time("08 09:00"), mm(0.2)),
    (1, jan_time("08 09:00"), mm(0.2)),
    (2, jan_time("09 09:00"), None),
]


def test_read_sensor_csv_maps_columns_by_header_name(spark, tmp_path):
    (tmp_path / "20240108T110000.csv").write_text(
        "IdSensore,Data,Valore,Stato,idOperatore\r\n1,a,0.2,ok,4\r\nx,,n/d,,4\r\n",
        "utf-8-sig",
    )
    (tmp_path / "rain-20240108T230000.csv.gz").write_bytes(
        gzip.compress(
            b'"idOperatore",Quota,Valore,Data,IdSensore,Stato\n1,9,-9999,"b, c",2,bad\n'
        )
    )
    (tmp_path / "20240109T110000.csv").write_text("")
    assert_rows_equal(
        csv_files.read_sensor_csv(spark, str(tmp_path)),
        [
            (jan_time("08 11:00"), 1, "a", mm(0.2), "ok", 4),
            (jan_time("08 11:00"), None, None, None, None, 4),
            (jan_time("08 23:00"), 2, "b, c", mm(-9999), "bad", 1),
        ],
    )


def test_read_sensor_csv_rejects_missing_column(spark, tmp_path):
    (tmp_path / "20240108T110000.csv").write_text(
        "IdSensore,Data,Stato,idOperatore\n1,a,ok,4\n"
    )
    with pytest.raises(ValueError, match="lacks valore"):
        csv_files.read_sensor_csv(spark, str(tmp_path))


def test_read_sensor_csv_requires_timestamp_in_filename(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "IdSensore,Data,Valore,Stato,idOperatore\n1,a,0,ok,4\n"
    )
    with pytest.raises(Exception, match="no time like"):
        csv_files.read_sensor_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("index", [False, True])
def test_csv_export_overwrites_in_time_order_and_round_trips(
    spark, frame, tmp_path, index
):
    csv_files.write_integrated_csv(
        frame(schemas.HOURLY, HOURLY_ROWS * 2), str(tmp_path)
    )
    csv_files.write_integrated_csv(
        frame(schemas.HOURLY, HOURLY_ROWS), str(tmp_path), index
    )
    lines = [
        ",".join(schemas.HOURLY.names),
        f"2024-01-08 09:00:00,-3.67,{2**53 + 1},4,2,0.67,3,1.2",
        "2024-01-08 10:00:00,,,1,0,0.0,0,",
    ]
    prefixes = [",", "0,", "1,"] if index else ["", "", ""]
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        prefix + line for prefix, line in zip(prefixes, lines)
    ]
    assert_rows_equal(csv_files.read_integrated_csv(spark, str(tmp_path)), HOURLY_ROWS)


@pytest.mark.parametrize("name", ["notes.csv", "_notes"])
def test_csv_export_does_not_overwrite_unrelated_files(frame, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.write_integrated_csv(
            frame(schemas.HOURLY, HOURLY_ROWS), str(tmp_path)
        )
    assert (tmp_path / name).read_text() == "keep me"


def test_read_integrated_csv_accepts_pandas_style_export(spark, tmp_path):
    export_path = tmp_path / "hourly.csv"
    header = ",".join(["", *schemas.HOURLY.names])
    export_path.write_text(f"{header}\n0,2024-01-08 09:00,2.5,10.0,4,2.0,0.5,4,\n")
    assert_rows_equal(
        csv_files.read_integrated_csv(spark, str(export_path)),
        [(jan_time("08 09:00"), 2.5, 10, 4, 2, 0.5, 4, None)],
    )


def test_read_posts_tolerates_extra_and_missing_fields(spark, tmp_path):
    # Synthetic posts.
    (tmp_path / "posts.json").write_text(
        '{"id": "1", "text": "ok", "disagio": 0, "created_at": "2024-01-08T09:00:00Z"}\n'
        '{"_id": {"$oid": "a"}, "id": "2", "created_at": {"$date": "2024-01-08T11:00:00+01:00"}}\n'
    )
    assert_rows_equal(
        documents.read_posts(spark, str(tmp_path)),
        [
            ("1", "ok", None, None, None, 0, jan_time("08 09:00")),
            ("2", None, None, None, None, None, jan_time("08 10:00")),
        ],
    )
