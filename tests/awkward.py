"""A small synthetic archive covering the edge cases that the schemas allow.

Values are sampled from short lists clustered around the thresholds, so ties, duplicates and
boundary cases are common. The data is skewed: one train, station, gauge and author each account
for about a third of their table. The dates span a week boundary and a month boundary, and many
payloads are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from functools import cache

from railgauge.sources import archive
from tests.support import mm

START = datetime(2024, 3, 27)
NUM_DAYS = 7

TRAINS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 2**40]
STATIONS = ["S1", "S1", "S1", "S2", "S3", "s3", "S3 ", "Sè", "S9", ""]
GAUGES = [1, 1, 1, 2, 3, 4, 5, 6, 99]
DELAYS = [None, -3, -2, 0, 0, 1, 2, 3, 4, 5, 9, 10, 12, 25]
RAIN = [
    None,
    mm(0),
    mm(0),
    mm(0),
    mm(0.05),
    mm(0.15),
    mm(0.2),
    mm(0.25),
    mm(2.5),
    mm(7.001),
]
TAGS = [
    "Ritardi",
    "ritardi",
    "CITTÀ",
    "città",
    "pendolari",
    " bici",
    "",
    "😡",
    "ﬁlo",
    None,
]
PHRASES = [
    "Trenord",
    "TRENORD",
    "#trenord",
    "tre\nnord",
    "in RITARDO",
    "confermo",
    "è fermo",
    "èfermo",
    "2guasti",
    "gua\nsto",
    "\U0001d400fermi",
    "😡soppresso",
    "cancellato\tancora",
    "cancellazione\r\n",
    "tutto bene",
    "treno 1",
    "treno 1",
    "Treno 002,",
    "autotreno 3",
    "treno  4",
    f"treno {2**40}",
    "treno 1234567890123456789",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    '"text"',
    "<html></html>",
    "{'a': 1}",
    "[] []",
]
INVALID_NUMBERS = [None, "3", 2.5, True, 2**70, {"value": 1}]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for all ten tables, keyed by table name."""
    rng = random.Random(20240327)
    poll_times = [
        START + timedelta(days=NUM_DAYS, minutes=10 * n - 30, seconds=3)
        for n in range(8)
    ]
    poll_times += [START + timedelta(days=2, hours=8)]
    return {
        archive.STATIONS: [
            ("S1", "Uno"),
            ("S2", None),
            ("S3", " Tre "),
            ("Sè", "Uno"),
            ("S7", ""),
        ],
        archive.POLLING_LIST: [
            (station,) for station in ("S1", "S1", "S2", "Sè", "S7", "S9", None)
        ],
        archive.SENSORS: list(
            enumerate(["MI", "MI", "mi", None, "BG", None, "LC"], start=1)
        ),
        archive.OBSERVATIONS: _generate_observations(rng),
        archive.POSTS: _generate_posts(rng),
        archive.READINGS: _generate_readings(rng),
        archive.RESPONSES: _generate_responses(rng, poll_times),
        archive.REQUESTS: [
            (n, rng.choice(poll_times), *_random_train_and_origin(rng))
            for n in range(300)
        ],
        archive.STATUS_LINES: _generate_status_lines(rng),
        archive.SENSOR_FEED: _generate_sensor_feed(rng),
    }


def _random_timestamp(
    rng: random.Random, hours: list[int], days: int = NUM_DAYS
) -> datetime:
    """Return a timestamp on a ten-minute boundary, occasionally offset by one microsecond."""
    return START + timedelta(
        days=rng.randrange(days),
        hours=rng.choice(hours),
        minutes=10 * rng.randrange(6),
        microseconds=rng.choice([0, 0, 0, 0, 0, 1, -1]),
    )


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _random_train_and_origin(rng: random.Random) -> tuple[int | None, str | None]:
    return rng.choice([*TRAINS, None]), rng.choice([*STATIONS, None])


def _random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(PHRASES, k=rng.randrange(6)))


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(TRAINS),
            rng.choice([*STATIONS, None]),
            rng.choice(DELAYS),
            _random_timestamp(rng, [0, 7, 8, 9, 11, 23]),
        )
        for _ in range(420)
    ]
    rows += [
        (9, "S2", None, START + timedelta(days=day, hours=15)) for day in (0, 1, 2, 5)
    ]
    rows += [(10, "S2", 1440, START + timedelta(hours=8))]
    return _add_duplicates(rng, rows)


def _generate_posts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            str(n),
            _random_text(rng).replace("\n", "").replace("\t", " "),
            rng.choice([None, "Ada", "ADA 🚆", ""]),
            rng.choice(
                [None, "Bot", "bot", "BOT", "Zoè", "ZOÈ", "bot ", "", f"user{n}"]
            ),
            rng.choices(TAGS, k=rng.randrange(5)),
            rng.choice([0, 1, 1]),
            _random_timestamp(rng, [0, 1, 8, 9, 9, 10, 20]),
        )
        for n in range(320)
    ]
    return _add_duplicates(rng, rows)


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(600):
        ts = _random_timestamp(rng, [0, 1, 8, 9, 10, 23], NUM_DAYS - 1)
        rows.append(
            (rng.choice(GAUGES), ts, mm(0) if ts.day == 29 else rng.choice(RAIN))
        )
    rows = [row for row in rows if row[0] != 5 or row[1] < START + timedelta(days=3)]
    rows += [
        (2, START + timedelta(hours=9), mm(-9999)),
        (3, START + timedelta(hours=12), None),
    ]
    return _add_duplicates(rng, rows)


def _fuzz_payload(rng: random.Random, value: dict | list) -> str | None:
    """Serialize to JSON, occasionally returning a truncated, wrong-type or non-JSON payload."""
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    wrong_type = json.dumps([value] if isinstance(value, dict) else {"numeroTreno": 1})
    malformed_payloads = [
        *INVALID_PAYLOADS,
        text[:-1],
        text[: len(text) // 2],
        text + "]",
        wrong_type,
    ]
    return (
        rng.choice(malformed_payloads)
        if rng.random() < 0.15
        else rng.choice([text, f" {text}\n"])
    )


def _fuzz_fields(rng: random.Random, **fields: object) -> dict:
    """Randomly drop some fields and replace some integers with invalid values."""
    retained_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.03
    }
    return {
        name: (
            rng.choice(INVALID_NUMBERS)
            if isinstance(value, int) and rng.random() < 0.04
            else value
        )
        for name, value in retained_fields.items()
    }


def _generate_responses(rng: random.Random, poll_times: list[datetime]) -> list[tuple]:
    def generate_board_entry() -> object:
        if rng.random() < 0.05:
            return rng.choice([None, 1, "text", [{"numeroTreno": 1}], {}])
        return _fuzz_fields(
            rng,
            numeroTreno=rng.choice(TRAINS),
            categoria=rng.choice(["REG", "reg", None]),
            codOrigine=rng.choice([*STATIONS, None, None]),
            origine='Ca\' "Fiera"',
            destinazione=None,
            ritardo=rng.choice(DELAYS),
            codiceCliente=rng.choice([63] * 14 + [1, 2]),
            extra=[{"ritardo": 99}],
        )

    def generate_train_details(train_number: int | None) -> dict:
        departure_times = [
            "07:35",
            "23:58",
            "00:03",
            "19:35",
            "--:--",
            "7:35",
            "24:00",
            "07:35\n",
            None,
        ]
        return _fuzz_fields(
            rng,
            numeroTreno=train_number,
            categoria="REG",
            idOrigine=rng.choice([*STATIONS, None]),
            origine="Da",
            idDestinazione=rng.choice(["S2", "S4", None]),
            destinazione="A",
            ritardo=rng.choice(DELAYS),
            compOrarioPartenza=rng.choice(departure_times),
            compOrarioPartenzaZeroEffettivo=rng.choice(departure_times),
        )

    calls = []
    for poll_ts in poll_times:
        for _ in range(22):
            board = [generate_board_entry() for _ in range(rng.randrange(5))]
            station = rng.choice([*STATIONS, None])
            calls.append(
                (
                    rng.choice(["partenze", "arrivi"]),
                    poll_ts,
                    station,
                    None,
                    None,
                    board,
                )
            )
        for _ in range(70):
            train_number, origin = _random_train_and_origin(rng)
            calls.append(
                (
                    "andamentoTreno",
                    poll_ts,
                    None,
                    train_number,
                    origin,
                    generate_train_details(train_number),
                )
            )
        for _ in range(16):
            lookup_result = _fuzz_fields(rng, codLocOrig=rng.choice([*STATIONS, None]))
            train_number = rng.choice([*TRAINS, None])
            calls.append(
                ("cercaNumeroTreno", poll_ts, None, train_number, None, lookup_result)
            )
        calls.append(("PARTENZE", poll_ts, "S1", None, None, []))
    rng.shuffle(calls)
    status_codes = [200] * 12 + [204, 204, 204, 403, 500, None]
    return [
        (n, *call, rng.choice(status_codes), _fuzz_payload(rng, body))
        for n, (*call, body) in enumerate(calls)
    ]


def _generate_status_lines(rng: random.Random) -> list[tuple]:
    invalid_timestamps = [
        None,
        "",
        "ieri sera",
        "2024-02-30T08:05:00Z",
        "2024-03-28T24:00:00Z",
        "2024-03-28T08:05:00+01",
        "2024-03-28T08:05:00.5Z",
        "2024-3-28T08:05:00Z",
        "2024-03-28T08:05:00Z\n",
    ]
    payloads = []
    for n in range(260):
        created_at = (
            f"{_random_timestamp(rng, [0, 1, 9], NUM_DAYS + 1):%Y-%m-%dT%H:%M:%SZ}"
        )
        tags = [{"text": tag} for tag in rng.choices(TAGS, k=rng.randrange(3))]
        status = _fuzz_fields(
            rng,
            id_str=rng.choice([str(n)] * 20 + ["0", None]),
            text=rng.choice([_random_text(rng)] * 20 + [None]),
            created_at=(
                rng.choice(invalid_timestamps) if rng.random() < 0.12 else created_at
            ),
            user=rng.choice(
                [{"name": "Ada", "screen_name": "ada"}, {"name": None}, None, "ada"]
            ),
            entities=rng.choice(
                [{"hashtags": tags}] * 4 + [{"hashtags": None}, {}, None]
            ),
        )
        payloads.append(_fuzz_payload(rng, status))
    payloads += ['{"delete": {"status": {"id_str": "1"}}}', '{"limit": {"track": 3}}']
    ingested_at = START + timedelta(days=NUM_DAYS + 1)
    return [
        (n, ingested_at + timedelta(seconds=n - 100), payload)
        for n, payload in enumerate(_add_duplicates(rng, payloads))
    ]


def _generate_sensor_feed(rng: random.Random) -> list[tuple]:
    def fuzz_timestamp(ts: datetime) -> str | None:
        padded = f"{ts:%d/%m/%Y %I:%M:%S %p}"
        unpadded = f"{ts.day}/{ts.month}/{ts.year} {ts.hour % 12 or 12}:{ts:%M:%S %p}"
        invalid_timestamps = [
            None,
            "",
            f" {padded}",
            f"{padded} ",
            f'{padded}", x',
            f"{ts:%d/%m/%Y %H:%M:%S}",
            ts.isoformat(),
            "31/04/2024 01:00:00 AM",
            "02/04/2024 00:10:00 AM",
            "02/04/2024 13:10:00 PM",
            "02/04/24 01:10:00 PM",
            "02/04/2024 01:1:00 PM",
        ]
        return rng.choice(
            invalid_timestamps
            if rng.random() < 0.15
            else [padded, unpadded, padded.lower()]
        )

    rows = []
    # The third download is stale: all of its readings are older than the high-water mark.
    for download_index, latest_hour in enumerate([2, 5, 3, 25]):
        downloaded_at = START + timedelta(
            days=NUM_DAYS - 1, hours=11 + 12 * download_index
        )
        latest_ts = START + timedelta(days=NUM_DAYS - 1, hours=latest_hour)
        rows += [
            (
                downloaded_at,
                rng.choice([*GAUGES, None]),
                fuzz_timestamp(latest_ts - timedelta(minutes=10 * rng.randrange(30))),
                rng.choice([*RAIN, mm(-9999)]),
                rng.choice(["ok", "bad", None]),
                rng.choice([4, 4, 4, 4, 4, 1, None]),
            )
            for _ in range(120)
        ]
    return _add_duplicates(rng, rows)
