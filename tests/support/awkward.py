"""A small edge-case dataset with ties, boundary values, hot keys and malformed records.

All data is synthetic, including the corrupt messages. Timestamps are aligned to a coarse grid so
that gaps of exactly 90 seconds, 5 minutes and 90 minutes occur.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from functools import cache
from random import Random

from tests.support.tables import Record, at

HOT_SENSOR = "hot"

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_SENSORS = [
    "a",
    "A",
    " a",
    "b",
    "c",
    "d",
    "stuck",
    "stray",
    "",
    7,
    'q"',
    "é",
    "～",
    "😀",
]
_GATEWAYS = [b"gw-1", b"gw-1", b"gw-2", b"", None, b"\xff\xfe"]
_BAD_FLAGS = [
    None,
    -1,
    99,
    " 1 ",
    "01",
    "err",
    "",
    0.5,
    True,
    "9999999999",
    [1],
    {"v": 1},
]
_BAD_TIMESTAMPS = [
    None,
    "",
    "unsynced",
    1715724000,
    "2024-02-30 10:00:00",
    "2024-05-14 24:00:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:30",
    "2004-05-14 22:00:00",
]
_BAD_VALUES = [
    None,
    b"",
    b"  ",
    b"{}",
    b"null",
    b"42",
    b"boot ok",
    b'[{"nodeID":"a","payload":{"occupied":1}}]',
    b'{"nodeID":"a\xff","payload":{"occupied":1}}',
    b'{"nodeID":"a","payload":{"occupied":1}',
    b'{"nodeID":"a","payload":"1"}',
    b'{"nodeID":null,"payload":{"occupied":1}}',
    b'{"nodeId":"a","payload":{"occupied":1,"battery":3.5},"tags":[1],"":null}',
    b'{"carparkID":1,"event-time":"2024-05-01T00:00:00Z","slotOccupancy":5',
    b'{"carparkID":"1","event-time":"2024-05-01T00:00:00Z","slotOccupancy":5}',
    b'{"carparkID":1,"event-time":"2024-05-01T00:00:00Z","slotOccupancy":5.0}',
    b'{"carparkID":1,"event-time":"x","processing-time":"2024-05-01 00:10:00","slotOccupancy":7}',
]
_ZONE_MAP_LINES = [
    *[
        "a,1",
        "a,1",
        "a,2",
        "b,2",
        "b,3",
        '"c","3"',
        "d,+04,more",
        "stuck,5",
        "7,5",
        "hot,1",
    ],
    *[
        "é,6",
        "～,6",
        "😀,6",
        "A,x",
        " a,7",
        "B ,7",
        "quiet,8",
        "lost",
        ",9",
        '"",9',
        ",",
        "",
        "  ",
    ],
    *["#c,2", "d,7.0", "d, 4", "d,2147483648", "c\\,-1"],
    *["hot,6"] * 12,
]
_CARPARKS = [
    (1, "one", "north", 10, 0.0, 0.0),
    (2, "two", "north", 20, 600.0, 800.0),
    (3, "two", "NORTH", 30, -0.0, 0.0),
    (4, None, None, 10, -999.0, -10.0),
    (5, "five", None, 0, 10.0, 10.0),
    (6, "six", "south", None, 5.0, None),
    (7, "seven", "south", 10, math.nan, 0.0),
    (8, "eight", "south", 2**31 - 1, 1e300, -math.inf),
    (2**40, "far", "south", 10, 1000.5, 0.0),
    (11, "mute", "south", 10, 1.0, 1.0),
]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return unordered edge-case rows for every table, keyed by table name."""
    rng = Random(7)
    return {
        "lane1_records": _lane(rng, minutes=220, pace=1),
        "lane2_records": _lane(rng, minutes=30, pace=5),
        "lane3_records": _lane(rng, minutes=30, pace=10),
        "feed_records": _generate_totals_feed(rng),
        "zone_map_lines": [(line,) for line in _ZONE_MAP_LINES],
        "zone_map_edits": _generate_edits(rng),
        "sensor_checks": _generate_checks(rng),
        "carparks": _CARPARKS,
    }


def _lane(rng: Random, minutes: int, pace: int) -> list[Record]:
    """Generate lane records sent at ``pace`` times real time, over a third from one hot sensor."""
    messages = []
    for sensor in [*_SENSORS, HOT_SENSOR]:
        is_hot = sensor == HOT_SENSOR
        gaps = [0, 0, 0, 0.5] if is_hot else [0, 0.5, 1, 1, 1, 1, 1, 1.5, 5, 5.5]
        gateway = rng.choice(_GATEWAYS)
        occupied = 1
        minute = rng.randrange(4)
        last_minute = minutes * rng.choice([1, 1, 1, 0.7])
        while minute < last_minute:
            is_stuck = sensor == "stuck" or (is_hot and 20 < minute < 130)
            occupied ^= not is_stuck and rng.random() < 0.12
            delay = rng.choice([0] * 30 + [1e-6, -1e-6, 0.25, 400])
            value = _generate_slot_message(rng, sensor, occupied, minute)
            messages.append((at(minute / pace, seconds=delay), gateway, value))
            minute += 70 if sensor == "b" and 30 < minute < 100 else rng.choice(gaps)
    return _to_broker_records(rng, messages)


def _generate_slot_message(
    rng: Random, sensor: str | int, occupied: int, minute: float
) -> bytes | None:
    if rng.random() < 0.03:
        return rng.choice(_BAD_VALUES)
    timestamp = _format_timestamp(
        rng, at(minute, milliseconds=rng.choice([0] * 12 + [-10, 9, 10, 90_000]))
    )
    message = {
        "timestamp": rng.choice(_BAD_TIMESTAMPS) if rng.random() < 0.05 else timestamp,
        "nodeID": sensor,
        "payload": {
            "occupied": rng.choice(
                _BAD_FLAGS if rng.random() < 0.05 else [occupied, f"{occupied}"]
            )
        },
    }
    json_options = rng.choice(
        [{"separators": ",:"}, {"ensure_ascii": False}, {"indent": 1}]
    )
    return json.dumps(message, **json_options).encode()


def _format_timestamp(rng: Random, timestamp: datetime) -> str:
    tz = rng.choice(
        [UTC, UTC, timezone(timedelta(hours=2)), timezone(-timedelta(minutes=210))]
    )
    precision = "milliseconds" if timestamp.microsecond else "seconds"
    text = timestamp.astimezone(tz).isoformat(rng.choice(" T"), precision)
    return text.replace("+00:00", rng.choice(["", "Z"]))


def _generate_totals_feed(rng: Random) -> list[Record]:
    """Generate 16 days of totals with gaps and corrections. The first car park is a hot key."""
    messages = []
    for carpark_id in [*[row[0] for row in _CARPARKS[:-1]], 99]:
        hour = -16 * 24 + rng.randrange(30)
        while hour < 0:
            baseline = (
                4
                if carpark_id == 4
                else round(6 + 4 * math.sin(carpark_id + hour * math.pi / 12))
            )
            for _ in range(6 if carpark_id == 1 else rng.choice([1, 1, 2])):
                minute = rng.choice([0, 0, 30])
                timestamp = at(
                    minute, hours=hour, milliseconds=rng.choice([0] * 9 + [-1])
                )
                factor = 1 if carpark_id == 4 else rng.choice([1] * 30 + [0, 3, -1])
                message = {
                    "carparkID": carpark_id,
                    rng.choice(["event-time", "processing-time"]): _format_timestamp(
                        rng, timestamp
                    ),
                    "slotOccupancy": baseline * factor,
                }
                value = json.dumps(message).encode()
                arrival = at(hours=hour + rng.choice([1, 1, 1, 50]))
                if rng.random() < 0.02:
                    value = rng.choice(_BAD_VALUES)
                messages.append((arrival, b"1", value))
            hour += rng.choice([1] * 60 + [2, 7, 8])
    return _to_broker_records(rng, messages)


def _to_broker_records(rng: Random, messages: list[tuple]) -> list[Record]:
    """Assign messages to three partitions with offset gaps and return them in random order."""
    offsets = [0, 999_900, 2**31 - 50]
    records = []
    for arrival, key, value in sorted(messages, key=lambda message: message[0]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 200 + [2, 5, 3_000_000])
        records.append(
            Record(offsets[partition], partition, "topic", arrival, 1, key, value)
        )
    rng.shuffle(records)
    return records


def _generate_edits(rng: Random) -> list[tuple]:
    sensors = [
        None,
        "a",
        "b",
        "c",
        "stray",
        "new",
        "",
        "x,y",
        'q"',
        " a",
        *[HOT_SENSOR] * 12,
    ]
    zones = [None, 1, 2, 6]
    edits = [
        (
            edit_id,
            at(10 * rng.randrange(25)),
            rng.choice(sensors),
            rng.choice(zones),
            None,
        )
        for edit_id in rng.sample(range(1000), 90)
    ]
    return edits + edits[:10]


def _generate_checks(rng: Random) -> list[tuple]:
    sensors = [None, "quiet", HOT_SENSOR, *map(str, _SENSORS[1:])]
    outcomes = [None, True, False]
    return [
        (
            check_id,
            rng.choice(sensors),
            at(days=rng.randrange(2)),
            rng.choice(outcomes),
            "",
        )
        for check_id in range(-10, 40)
    ]
