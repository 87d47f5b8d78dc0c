"""Tests for column expressions, focusing on edge cases that break naive implementations."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railgauge.functions import clock, payloads, rounding, text
from railgauge.schemas import INT, STRING, build_schema
from tests.support import jan_time


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression and maps each input to its result."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in inputs])
        return dict(df.select("value", expression("value")).collect())

    return evaluate_expression


def test_share_rounding_matches_python_round(frame):
    fractions_df = frame(
        "k long, n long", [(k, n) for n in range(1, 201) for k in range(n + 1)]
    )
    rounded_df = fractions_df.select(
        "k", "n", rounding.round_share_half_even(F.col("k") / F.col("n"))
    )
    assert all(share == round(k / n, 2) for k, n, share in rounded_df.collect())


@pytest.mark.parametrize("places", [0, 1, 2])
def test_ties_round_away_from_zero(frame, places):
    cases = [(total, n) for total in range(-205, 206) for n in (1, 2, 3, 8, 20, 200)]
    rounded_df = frame("total long, n long", cases).select(
        "total", "n", rounding.round_half_away("total", "n", places)
    )
    step = Decimal(10) ** -places
    for total, n, value in rounded_df.collect():
        assert value == float((Decimal(total) / n).quantize(step, ROUND_HALF_UP))


def test_rounded_mean_of_all_nulls_is_null(frame):
    null_df = frame("value int", [(None,)])
    assert null_df.agg(rounding.rounded_mean("value", 2)).first()[0] is None


def test_parse_reading_time_requires_valid_day_first_timestamp(evaluate):
    expected = {
        "08/01/2024 08:05:00 PM": jan_time("08 20:05"),
        "8/1/2024 8:05:00 am": jan_time("08 08:05"),
        "08/01/2024 12:10:00 AM": jan_time("08 00:10"),
        "08/01/2024 12:10:00 Pm": jan_time("08 12:10"),
        "30/02/2024 08:05:00 PM": None,
        "08/01/2024 00:05:00 AM": None,
        "08/01/2024 20:05:00": None,
        "08/01/2024 08:05:60 PM": None,
        "08/01/2024 08:05:00 PM\n": None,
        "": None,
        None: None,
    }
    assert evaluate(clock.parse_reading_time, expected) == expected


def test_parse_status_time_requires_iso_utc_format(evaluate):
    expected = {
        "2024-01-08T08:05:00Z": jan_time("08 08:05"),
        "2024-01-08T08:05:00+01": None,
        "2024-01-08 08:05:00Z": None,
        "2023-02-29T08:05:00Z": None,
    }
    assert evaluate(clock.parse_status_time, expected) == expected


def test_hour_bucket_floors_before_and_after_epoch(evaluate):
    expected = {
        jan_time("08 09:59:59.999999"): jan_time("08 09:00"),
        jan_time("08 10:00"): jan_time("08 10:00"),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert evaluate(clock.hour_bucket, expected, "timestamp") == expected


def test_normalize_text_cleans_tabs_and_line_feeds_but_keeps_carriage_returns(evaluate):
    assert evaluate(text.normalize_text, ["a\tb\r\nc\n😡"]) == {
        "a\tb\r\nc\n😡": "a b\rc😡"
    }


def test_complaint_flag_matches_stems_anywhere_or_at_word_start(evaluate):
    expected = {
        "in RITARDO": (1, 1),
        "Confermo": (1, 0),
        "èguasto": (1, 0),
        "\U0001d400fermi": (1, 0),
        "2soppressi": (1, 1),
        "😡cancellato": (1, 1),
        "ferma qui": (0, 0),
        "": (0, 0),
    }

    def build_flags(column):
        return F.struct(
            text.complaint_flag(column), text.complaint_flag(column, at_word_start=True)
        )

    assert evaluate(build_flags, expected) == expected


def test_contains_any_matches_terms_literally(evaluate):
    expected = {"la S.5 è piena": True, "la s15 è piena": False, "RE(2)": True}
    assert (
        evaluate(lambda column: text.contains_any(column, ["S.5", "re(2"]), expected)
        == expected
    )


@pytest.mark.parametrize("terms", ["treno", []])
def test_contains_any_requires_non_empty_list(spark, terms):
    with pytest.raises(ValueError):
        text.contains_any("text", terms)


def test_named_trains_extracts_complete_digit_sequences(evaluate):
    expected = {
        "Treno 7, treno 007 e treno 8b": [7, 8],
        "treno  7, treni 8, treno ٣": [],
        f"treno {'9' * 18} treno {'9' * 19}": [10**18 - 1],
    }
    assert evaluate(text.named_trains, expected) == expected


# Synthetic payloads, most of them intentionally malformed.
JSON_ARRAY_CASES = {
    ' [{"n": 1, "s": "a", "more": [1]}]\n': [(1, "a")],
    "[]": [],
    '[7, {"n": 2}, null, [{"n": 3}], {}]': [None, (2, None), None, None, (None, None)],
    '[{"n": "2", "s": "a"}, {"n": 2.5}, {"n": true}]': [
        (None, "a"),
        (None, None),
        (None, None),
    ],
    '[{"n": {"n": 1}, "s": "a"}, {"n": 99999999999, "s": "b"}]': [
        (None, "a"),
        (None, "b"),
    ],
    '[{"n": 1, "n": 2}, 0]': [(2, None), None],
    '[{"n": 1}, {"n"': None,
    '[{"n": 1}] []': None,
    '[{"n": 1}], []': None,
    '[{"n": 1}]]': None,
    '[{"n": 1},]': None,
    "[{'n': 1}]": None,
    '[{"n": NaN}]': None,
    '[{"s": "unclosed\n, "n": 1}]': None,
    '{"n": 1}': None,
    "null": None,
    "": None,
    None: None,
}


def test_json_parsing_rejects_invalid_syntax_but_tolerates_schema_mismatches(frame):
    df = frame("text string", [(payload,) for payload in JSON_ARRAY_CASES])
    parsed_df = payloads.with_parsed_json(
        df, "value", "text", ArrayType(build_schema(n=INT, s=STRING))
    )
    assert dict(parsed_df.collect()) == JSON_ARRAY_CASES


def test_json_bracket_requires_well_formed_json(evaluate):
    expected = {
        payload: None if value is None else "["
        for payload, value in JSON_ARRAY_CASES.items()
    }
    assert evaluate(payloads.json_bracket, JSON_ARRAY_CASES) == {
        **expected,
        '{"n": 1}': "{",
    }
