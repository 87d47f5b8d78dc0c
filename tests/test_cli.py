"""End-to-end tests that run CLI commands sequentially, as a scheduler would."""

from __future__ import annotations

import pytest

from railgauge.cli import main
from railgauge.jobs import maintenance
from railgauge.plans.catalog import get_all_queries, get_equivalent_sql
from railgauge.sources import warehouse as layouts
from railgauge.sources.csv_files import read_integrated_csv
from railgauge.sources.documents import write_posts
from railgauge.streaming import gauges, hourly, service
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def job(awkward_dir, warehouse):
    path_args = ["--source", awkward_dir, "--warehouse", warehouse.folder]
    return lambda *args: main([*map(str, args), *path_args])


@pytest.mark.parametrize(
    "command, layout, query",
    [
        ("refresh-delays", maintenance.TRAIN_STATES, "refresh_delays"),
        ("watch rain-spells", gauges.RAIN_SPELLS, "stream_rain_spells"),
        (
            "watch-hourly --files-per-batch 1",
            hourly.LIVE_HOURLY,
            "stream_integrated_hourly",
        ),
        ("watch-complaints", hourly.LIVE_HOURLY_COMPLAINTS, "stream_hourly_complaints"),
        ("watch-service", service.SERVICE_HEALTH, "stream_service_health"),
        ("collect-rain", layouts.REJECTED_READINGS, "unreadable_readings"),
    ],
)
def test_command_populates_target_table(
    job, warehouse, awkward_dir, command, layout, query
):
    job(*command.split())
    columns, expected = run_sql(get_equivalent_sql(query), awkward_dir)
    assert_rows_equal(warehouse.table(layout).read().select(columns), expected)


@pytest.mark.parametrize(
    "model, column",
    [
        ("late-trains", "late_probability"),
        ("next-hour", "predicted_rit"),
        ("complaints", "complaint_score"),
    ],
)
def test_saved_model_scores_recent_rows(spark, job, tmp_path, model, column):
    model_args = ["--model-dir", tmp_path / "model"]
    scores_path = str(tmp_path / "scores")
    job("fit", model, *model_args)
    job("score", model, *model_args, "--since", "2024-04-01", "--output", scores_path)
    scores = [row[column] for row in spark.read.parquet(scores_path).collect()]
    assert scores and None not in scores


def test_lists_and_runs_named_queries(spark, awkward_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    main(["query", "regional_stations", "--source", awkward_dir])
    assert "Uno" in capsys.readouterr().out
