"""Tests that all raw JSON parsers agree on which payloads are well-formed or malformed.

All payloads are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import json

from railgauge import schemas
from railgauge.operators import boards, responses, statuses
from tests.support import assert_rows_equal, jan_time

STATUS = {"id_str": "1", "text": "trenord", "created_at": "2024-01-08T09:00:00Z"}


def make_injection_payloads(valid_json: str) -> list[str]:
    """Append suffixes to valid JSON that try to break out of the parser's JSON wrapper."""
    sentinel = (
        '[{"frame_mark":"x"}]' if valid_json.startswith("[") else '{"frame_mark":"x"}'
    )
    suffixes = [
        '],"x":[1',
        '],"end_of_frame":true}',
        ',"end_of_frame"]',
        f",{sentinel}]}}",
        f",{valid_json}",
        f'],"values":[{valid_json},{valid_json}',
        f'],"values":[{sentinel},{valid_json},{sentinel}]}}',
    ]
    return [valid_json + suffix for suffix in suffixes]


def make_responses_df(frame, endpoint, bodies):
    rows = [
        (n, endpoint, jan_time("08 09:00"), "S1", 1, "S1", 200, body)
        for n, body in enumerate(bodies)
    ]
    return frame(schemas.RESPONSES, rows)


def lines(frame, payloads):
    rows = [(n, jan_time("08 09:00"), payload) for n, payload in enumerate(payloads)]
    return statuses.parse_statuses(frame(schemas.STATUS_LINES, rows))


def test_sightings_rejects_and_outcomes_agree_on_board_validity(frame):
    valid_bodies = [
        '[{"numeroTreno": 1}]',
        ' [7, {"numeroTreno": 1, "frame_mark": {}}] ',
    ]
    invalid_bodies = [
        *make_injection_payloads(valid_bodies[0]),
        *make_injection_payloads(valid_bodies[1].strip()),
        '{"numeroTreno": 1}',
        "null",
        None,
    ]
    responses_df = make_responses_df(frame, "partenze", valid_bodies + invalid_bodies)
    expected_rejects = [(n,) for n in range(2, 2 + len(invalid_bodies))]
    assert_rows_equal(
        boards.board_sightings(responses_df).select("response_id"), [(0,), (1,)]
    )
    assert_rows_equal(
        boards.unusable_boards(responses_df).select("response_id"), expected_rejects
    )
    unreadable_df = responses.classify_responses(responses_df).filter("NOT readable")
    assert_rows_equal(unreadable_df.select("response_id"), expected_rejects)


def test_status_and_train_detail_parsers_reject_injection_payloads(frame):
    payloads = make_injection_payloads(json.dumps(STATUS))
    assert_rows_equal(
        lines(frame, payloads).select("reason"), [("malformed",)] * len(payloads)
    )
    assert_rows_equal(
        responses.extract_train_details(
            make_responses_df(frame, "andamentoTreno", payloads)
        ),
        [],
    )


def test_string_fields_reject_objects_and_arrays_but_accept_json_like_strings(frame):
    fields = {
        "numeroTreno": 1,
        "categoria": [1],
        "origine": {"a": 1},
        "destinazione": '{"a":1}',
    }
    columns = ["numero", *list(fields)[1:]]
    expected = [(1, None, None, '{"a":1}')]
    sightings_df = boards.board_sightings(
        make_responses_df(frame, "arrivi", [json.dumps([fields])])
    )
    details_df = responses.extract_train_details(
        make_responses_df(frame, "andamentoTreno", [json.dumps(fields)])
    )
    assert_rows_equal(sightings_df.select(columns), expected)
    assert_rows_equal(details_df.select(columns), expected)

    edge_case_fields = {
        "text": "[1]",
        "user": {"name": []},
        "entities": {"hashtags": [{"text": {}}]},
    }
    parsed_df = lines(
        frame,
        [
            json.dumps(STATUS | edge_case_fields),
            json.dumps(STATUS | {"text": ["trenord"]}),
        ],
    )
    assert_rows_equal(
        parsed_df.select("text", "user.name", "entities.hashtags.text", "reason"),
        [("[1]", None, [None], None), (None, None, None, "missing_field")],
    )
