"""Boundary cases for each analysis job, with hand-calculated expected rows."""

from datetime import date, datetime
from typing import NamedTuple

import pytest

from kerbflow.jobs import JOBS
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import side_by_side
from tests.support.tables import (
    Record,
    at,
    make_reading,
    record,
    make_report,
    write_tables,
)

TUESDAY = date(2024, 5, 14)
ZONE_MAP_ROWS = [("a,1",), ("a,1",), ("b,1",)]


class Case(NamedTuple):
    tables: dict[str, list]
    rows: list[tuple]


def at_hour(hours: float) -> datetime:
    return at(hours=hours)


def make_peak_reports(carpark_id: int, peaks_by_hour: dict[float, int]) -> list[Record]:
    return [
        make_report(carpark_id, peak, at_hour(hour))
        for hour, peak in peaks_by_hour.items()
    ]


def make_readings(
    node_id: str, occupied_by_minute: dict[float, object]
) -> list[Record]:
    return [
        make_reading(node_id, occupied, at(minute))
        for minute, occupied in occupied_by_minute.items()
    ]


def make_carpark(
    carpark_id: int, easting: float = 0, northing: float = 0, capacity: int = 100
) -> tuple:
    return carpark_id, "name", "centre", capacity, easting, northing


def make_feed_tables(
    carparks: list[tuple], *report_lists: list[Record]
) -> dict[str, list]:
    return {"carparks": carparks, "feed_records": sum(report_lists, [])}


def lane(*record_lists: list[Record]) -> dict[str, list]:
    return {"zone_map_lines": ZONE_MAP_ROWS, "lane1_records": sum(record_lists, [])}


def with_gateway(gateway: str, records: list[Record]) -> list[Record]:
    return [rec._replace(record_key=gateway.encode()) for rec in records]


# The second event time is 10 ms behind the first and so is late; the third is only 9 ms behind.
WATERMARK_BOUNDARY_READINGS = [
    make_reading("a", 1, at(milliseconds=10), arrival=at()),
    make_reading("b", 1, at(), arrival=at(1)),
    make_reading("c", 1, at(milliseconds=1), arrival=at(1)),
]

CARPARK_CASES = {
    "occupancy_rollup": Case(
        make_feed_tables(
            [
                make_carpark(1),
                make_carpark(2, capacity=50),
                make_carpark(3, capacity=0),
            ],
            make_peak_reports(1, {0: 99, 1: 60}),
            make_peak_reports(1, {0: 40}),
            make_peak_reports(2, {0: 20, 0.5: 5}),
            make_peak_reports(3, {0: 9}),
        ),
        [
            ("all", TUESDAY, None, None, 3, 0.48, 60, at_hour(0)),
            ("carpark", TUESDAY, "centre", 1, 2, 0.5, 60, at_hour(1)),
            ("carpark", TUESDAY, "centre", 2, 1, 0.4, 20, at_hour(0)),
            ("district", TUESDAY, "centre", None, 3, 0.48, 60, at_hour(0)),
        ],
    ),
    "carpark_weekly_profile": Case(
        make_feed_tables(
            [make_carpark(1)], make_peak_reports(1, {0: 90, 168: 89, 2: 120})
        ),
        [(1, 2, 22, 2, 0.895, 89.5, 0.5), (1, 3, 0, 1, 1.2, 120.0, 1.0)],
    ),
    "carpark_full_episodes": Case(
        make_feed_tables(
            [make_carpark(1)], make_peak_reports(1, {1: 90, 2: 95, 3: 89, 4: 90, 6: 91})
        ),
        [
            (1, at_hour(1), at_hour(3), 2, 95, True),
            (1, at_hour(4), at_hour(5), 1, 90, False),
            (1, at_hour(6), at_hour(7), 1, 91, False),
        ],
    ),
    "history_gap_fill": Case(
        make_feed_tables([], make_peak_reports(1, {0: 0, 7: 70, 15: 5})),
        [
            (1, at_hour(0), 0.0, "reported"),
            *[(1, at_hour(n), 10.0 * n, "interpolated") for n in range(1, 7)],
            (1, at_hour(7), 70.0, "reported"),
            *[(1, at_hour(n), None, "missing") for n in range(8, 15)],
            (1, at_hour(15), 5.0, "reported"),
        ],
    ),
    "occupancy_anomalies": Case(
        make_feed_tables(
            [make_carpark(1), make_carpark(2), make_carpark(3)],
            make_peak_reports(1, {0: 24, 24: 50, 48: 50, 72: 50, 144: 50}),
            make_peak_reports(2, {0: 75, 24: 50, 48: 50, 72: 50, 144: 50}),
            make_peak_reports(3, {0: 99, 24: 50, 48: 50, 72: 50, 96: 50}),
        ),
        [(1, at_hour(0), 24, 50.0, 0.0, "low")],
    ),
    "overflow_alternatives": Case(
        make_feed_tables(
            [
                make_carpark(1),
                make_carpark(2, 600, 800),
                make_carpark(3, -1000, 0),
                make_carpark(4, 1000.001, 0),
                make_carpark(5),
            ],
            make_peak_reports(1, {0: 90, 1: 90, 2: 89}),
            *[make_peak_reports(carpark_id, {0: 70}) for carpark_id in (2, 3, 4)],
            make_peak_reports(5, {0: 71}),
        ),
        [(1, at_hour(0), 2, 2, 1000.0, 30), (1, at_hour(1), 0, None, None, None)],
    ),
    "nearby_demand_correlation": Case(
        make_feed_tables(
            [
                make_carpark(1),
                make_carpark(2, 600, 800),
                make_carpark(3, -1, 0),
                make_carpark(4),
            ],
            make_peak_reports(1, {n: n for n in range(25)}),
            make_peak_reports(2, {n: 50 - n for n in range(24)}),
            make_peak_reports(3, {n: 7 for n in range(25)}),
            make_peak_reports(4, {n: n for n in range(23)}),
        ),
        [(1, 2, 1000.0, 24, -1.0), (1, 3, 1.0, 25, None)],
    ),
    "seasonal_smoothing_forecast": Case(
        make_feed_tables([], make_peak_reports(1, {0: 100, 1: 200})),
        [(1, at_hour(n), 135.0 if n == 25 else 105.0, 2) for n in range(2, 26)],
    ),
    "carpark_feed_health": Case(
        make_feed_tables(
            [make_carpark(1), make_carpark(2)],
            make_peak_reports(1, {0: 101, 3: 101}),
            make_peak_reports(1, {0: 100}),
            make_peak_reports(3, {0: 1}),
        ),
        [
            (1, "reporting", 3, 1, 1, 2, 2, 1, at_hour(3)),
            (2, "never_reported", 0, 0, 0, 0, 0, 0, None),
            (3, "unregistered", 1, 0, 0, 1, 0, 0, at_hour(0)),
        ],
    ),
}

SLOT_CASES = {
    "zone_free_slots_by_minute": Case(
        lane(make_readings("a", {0: 1}), make_readings("b", {4: 0, 5: "err"})),
        [(at(1), 1, 1, 0, 1), (at(5), 1, 1, 1, 0), (at(6), 1, 0, 1, 1)],
    ),
    "parking_stays": Case(
        lane(
            make_readings("x", {0: 1, 1: 7, 200: 1, 201: 0, 202: 1}),
            make_readings("x", {202: 0, 203: 1}),
        ),
        [
            ("x", 1, at(), at(201), 12060.0, 2, False),
            ("x", 2, at(202), at(202), 0.0, 1, True),
            ("x", 3, at(203), None, None, 1, True),
        ],
    ),
    "stay_survival_curve": Case(
        lane(
            make_readings("a", {0: 0, 1: 1, 16: 0, 17: 1, 57: 0}),
            make_readings("b", {0: 0, 1: 1, 16: 1}),
        ),
        [
            (1, 15, 3, 1, 2 / 3),
            (1, 30, 3, 1, 2 / 3),
            (1, 60, 3, 0, 0.0),
            (1, 120, 3, 0, 0.0),
        ],
    ),
    "zone_turnover_hourly": Case(
        lane(make_readings("a", {0: 1, 59: 0, 60: 1, 130: 1})),
        [
            (1, at_hour(0), 0, 1, 2, 0.0),
            (1, at_hour(1), 1, 0, 2, 0.5),
            (1, at_hour(2), 0, 0, 2, 0.0),
        ],
    ),
    "zone_utilisation_hourly": Case(
        lane(make_readings("a", {0: 0, 58: 1, 61: 0, 115: 0})),
        [(1, at_hour(0), 420.0, 120.0, 2 / 7), (1, at_hour(1), 660.0, 60.0, 1 / 11)],
    ),
    "zone_refill_hourly": Case(
        lane(make_readings("a", {0: 1, 1: 0, 6: 1, 10: 0, 17: 1, 20: 0})),
        [(1, at_hour(0), 3, 2, 1, 360.0)],
    ),
    "busiest_slots_per_zone": Case(
        {
            "zone_map_lines": [(f"{node_id},1",) for node_id in "abcD"],
            "lane1_records": sum(
                (make_readings(node_id, {0: 0, 1: 1}) for node_id in "abcD"), []
            )
            + make_readings("c", {2: 0, 3: 1}),
        },
        [(1, 1, "c", 2, 0.4), (1, 2, "D", 1, 0.2), (1, 3, "a", 1, 0.2)],
    ),
    "zone_occupancy_outlook": Case(
        lane(make_readings("a", {0: 0, 1: 1, 2: 0, 9: 1}), make_readings("b", {9: 1})),
        [(1, 0, 1.0, 1.0), (1, 1, 0.0, 1.0), (1, 2, 2.0, 0.0)],
    ),
}

QUALITY_CASES = {
    "sensor_health_report": Case(
        lane(make_readings("a", {0: 0, 1: 1, 1.5: 9, 2: 0, 9.5: 0, 11: 1})),
        [("a", 6, 1, 5, 3, 2, 450.0), ("b", 0, 0, 0, 0, 0, 0.0)],
    ),
    "gateway_clock_report": Case(
        lane(
            [
                make_reading("a", 1, at(event), at(arrival))
                for event, arrival in [(0, 0), (2, 1), (1.5, 2), (1.5, 3)]
            ]
        ),
        [("gateway", 4, 15.0, 1, 2, 1)],
    ),
    "gateway_outage_impact": Case(
        lane(
            with_gateway("dies", make_readings("a", {0: 1, 2: 1})),
            with_gateway("pauses", make_readings("b", {0: 1, 1.5: 1, 3: 1})),
            with_gateway("unmapped", make_readings("x", {0: 1, 4.5: 1})),
        ),
        [("dies", at(), at(2), 1, 1, 0.5), ("dies", at(2), None, 1, 1, 0.5)],
    ),
    "offset_gap_audit": Case(
        lane(
            [
                record(None, at(n))._replace(record_offset=2**31 + n)
                for n in (5, 6, 8, 12)
            ]
        ),
        [
            ("lane1_records", 0, 2**31 + 7, 2**31 + 7, 1, at(6), at(8)),
            ("lane1_records", 0, 2**31 + 9, 2**31 + 11, 3, at(8), at(12)),
        ],
    ),
    "broker_partition_load": Case(
        lane(
            with_gateway("z", [record("abc")]),
            with_gateway("y", [record(None)]),
            [record("d")._replace(partition_no=1, record_key=None) for _ in range(2)],
        ),
        [(1, at_hour(0), 0, 2, 3, "y", 1, 0.5), (1, at_hour(0), 1, 2, 2, None, 0, 0.5)],
    ),
    # These synthetic messages are deliberately misspelt and truncated.
    "message_field_drift": Case(
        lane(
            [
                record('{"nodeId":null,"payload":{"occupied":"1"}}'),
                record('{"nodeID":"a"'),
            ]
        ),
        [
            (at_hour(0), "", "nodeId", "null", 1, 1, False),
            (at_hour(0), "", "payload", "object", 1, 1, True),
            (at_hour(0), "payload", "occupied", "string", 1, 1, True),
        ],
    ),
    "quarantine_salvage": Case(
        lane(
            [
                record(
                    '[0,{"NODEID":"a","timestamp":1715724000,"payload":{"occupied":true}}]'
                )._replace(record_offset=4)
            ]
        ),
        [(1, 0, 4, "not_object", 1, "a", 1, at())],
    ),
    "repeat_inflation_by_minute": Case(
        lane(
            make_readings("a", {0: 1, 0.5: 1, 0.9: -5, 1: "err"}),
            make_readings("b", {0: 1, 0.5: 0}),
        ),
        [(at(1), 5, -2, 2, 1, -3), (at(2), 1, 0, 0, 0, 0)],
    ),
    "lanes_merged_readings": Case(
        {
            "lane2_records": [
                make_reading("a", 0, at(), at(5)),
                make_reading("a", 1, at(), at(4)),
            ],
            "lane3_records": [make_reading("a", 0, at()), make_reading("a", 7, at(1))],
        },
        [("a", at(), 2, 1, at(4), 3, True)],
    ),
    "late_total_corrections": Case(
        {"lane2_records": WATERMARK_BOUNDARY_READINGS}, [(at(), 1, None, 1, "insert")]
    ),
    "watermark_delay_sweep": Case(
        {"lane2_records": WATERMARK_BOUNDARY_READINGS},
        [
            (2, 10, 3, 1, 1, 1),
            *[(2, delay, 3, 0, 0, 0) for delay in (5000, 60_000, 300_000, 1_800_000)],
            *[
                (3, delay, 0, 0, 0, 0)
                for delay in (10, 5000, 60_000, 300_000, 1_800_000)
            ],
        ],
    ),
}

SIMULATION_CASES = {
    "event_feed_restart": Case(
        {
            "lane2_records": [
                make_reading("z", 5, at()),
                *WATERMARK_BOUNDARY_READINGS,
                make_reading("z", 1, at(1)),
            ]
        },
        [
            (1, at(), 5, 1),
            (1, at(milliseconds=1), 1, 2),
            (1, at(milliseconds=10), 1, 2),
        ],
    ),
    "feed_start_at_newest": Case(
        {
            "lane3_records": [
                *make_readings("a", {0: 5, 1: 5, 2: 1}),
                make_reading("a", 1, at(), at(1.5)),
            ]
        },
        [(1, at(), 1)],
    ),
    "zone_feed_map_reload": Case(
        {
            **lane(
                make_readings("a", {0: 1, 1: 1, 1.5: 1, 2: 1}),
                make_readings("b", {1.5: 1}),
            ),
            "zone_map_edits": [(1, at(1), "a", 2, None), (2, at(1.1), "b", 3, None)],
        },
        [(at(1), 1, 2), (at(2), 1, 3), (at(2), 2, 1), (at(3), 2, 1)],
    ),
}

CASES = CARPARK_CASES | SLOT_CASES | QUALITY_CASES | SIMULATION_CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("boundaries")

    def run_job(job):
        return collect_sorted_rows(
            JOBS[job](
                spark.newSession(), write_tables(base_dir / job, **CASES[job].tables)
            )
        )

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(request, results, job):
    assert results[request.node.name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[job].rows
    ]
