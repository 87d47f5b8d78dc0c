"""Tests for graph traversals on a chain of stations far longer than one iteration covers."""

from __future__ import annotations

import pytest

from railgauge.operators import network
from tests.support import assert_rows_equal

LINE_STATIONS = [f"L{n:02}" for n in range(21)]


@pytest.fixture
def routes(frame):
    chain_edges = list(zip(LINE_STATIONS, LINE_STATIONS[1:]))
    cycle_and_branch_edges = [
        (LINE_STATIONS[-1], LINE_STATIONS[3]),
        ("L00", "spur"),
        ("feeder", "L07"),
    ]
    disconnected_edges = [("Y", "X"), ("Y", "Z")]
    return frame(
        "source string, target string",
        chain_edges + cycle_and_branch_edges + disconnected_edges,
    )


def test_connected_components_span_long_chains_and_ignore_edge_direction(routes):
    main_component = [
        (station, "L00", 23) for station in [*LINE_STATIONS, "spur", "feeder"]
    ]
    assert_rows_equal(
        network.find_station_components(routes),
        main_component + [(s, "X", 3) for s in "XYZ"],
    )


def test_hub_distance_follows_edge_direction_without_hop_limit(routes):
    hops_by_station = {station: hops for hops, station in enumerate(LINE_STATIONS)} | {
        "spur": 1
    }
    stations = [*hops_by_station, "feeder", "X", "Y", "Z"]
    assert_rows_equal(
        network.compute_hub_distance(routes),
        [(s, "L00", hops_by_station.get(s)) for s in stations],
    )
