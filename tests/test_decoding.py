"""Test that messages decode to typed readings and reports, and that bad values never fail a job.

All messages here are synthetic, including the corrupted ones.
"""

import json
import re

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.readings import decode_readings, valid_readings
from kerbflow.operators.reports import decode_reports
from kerbflow.plans.quality.salvage import recover_quarantined_readings
from kerbflow.plans.slots.stays import extract_stays
from kerbflow.sources.tables import read_table
from kerbflow.streaming.tables.archive import readings_archive
from kerbflow.streaming.tables.quarantine import validate_readings
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import get_physical_plan, create_isolated_session
from tests.support.tables import START, at, create_df, record

NULL_ROW = (None, None, None)

READING_CASES = {
    '{"timestamp":"2024-05-14 22:00:00","nodeID":"n","payload":{"occupied":"1"}}': (
        "n",
        1,
        START,
    ),
    '{ "payload": {"occupied": 0, "battery": 3}, "nodeID": " N\\u00e9" }': (
        " Né",
        0,
        None,
    ),
    '{"nodeID":7,"payload":{"occupied":" 01 "}}': ("7", 1, None),
    '{"nodeID":"","payload":{"occupied":-3}}': ("", -3, None),
    '{"nodeID":"n","payload":{"occupied":0.5}}': ("n", None, None),
    '{"nodeID":"n","payload":{"occupied":1.0}}': ("n", None, None),
    '{"nodeID":"n","payload":{"occupied":true}}': ("n", None, None),
    '{"nodeID":"n","payload":{"occupied":"err"}}': ("n", None, None),
    '{"nodeID":"n","payload":{"occupied":2147483648}}': ("n", None, None),
    '{"nodeID":"n","payload":"{\\"occupied\\":1}"}': ("n", None, None),
    '{"NODEID":"n","payload":{"occupied":1}}': (None, 1, None),
    '{"timestamp":"2024-05-14T22:00:00.5Z"}': (None, None, at(milliseconds=500)),
    '{"timestamp":"2024-05-15T00:00:00+02:00"}': (None, None, START),
    '{"timestamp":"2024-05-14 18:30:00.007-03:30"}': (None, None, at(milliseconds=7)),
    '{"timestamp":"2024-02-30 22:00:00"}': NULL_ROW,
    '{"timestamp":"2024-05-14"}': NULL_ROW,
    '{"timestamp":1715724000}': NULL_ROW,
    '{"nodeID":"n","payload":{"occupied":1}': NULL_ROW,
    '[{"nodeID":"n","payload":{"occupied":1}}]': NULL_ROW,
    b'{"nodeID":"n","note":"\xff"}': NULL_ROW,
    "boot ok": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}

REPORT_CASES = {
    '{"carparkID":7,"event-time":"2024-05-14T22:00:00.000Z","slotOccupancy":3}': (
        7,
        START,
        3,
    ),
    '{"carparkID":1099511627776,"processing-time":"2024-05-14 22:00:00"}': (
        2**40,
        START,
        None,
    ),
    '{"event-time":"soon","processing-time":"2024-05-14 22:00:00"}': (
        None,
        START,
        None,
    ),
    '{"carparkID":-1,"slotOccupancy":-1}': (-1, None, -1),
    '{"carparkID":"7","slotOccupancy":"3"}': NULL_ROW,
    '{"carparkID":7.0,"slotOccupancy":true}': NULL_ROW,
    '{"carparkID":9223372036854775808,"slotOccupancy":2147483648}': NULL_ROW,
    '{"carparkID":7,"slotOccupancy":3': NULL_ROW,
}


def _decode_values(spark, values, decoder, *columns):
    decoded_df = decoder(create_df(spark, map(record, values))).select(
        "record_offset", *columns
    )
    return {
        value: row[1:]
        for value, row in zip(values, collect_sorted_rows(decoded_df), strict=True)
    }


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_invalid_reading_fields_are_nulled_independently(spark, zone):
    session = create_isolated_session(spark, {"spark.sql.session.timeZone": zone})
    columns = ("node_id", "occupied", "event_time")
    assert (
        _decode_values(session, READING_CASES, decode_readings, *columns)
        == READING_CASES
    )


def _generate_corrupted_messages(message: bytes) -> set[bytes]:
    """Corrupt the message at each position by truncation, byte deletion and byte replacement."""
    replacements = [
        b"",
        b" ",
        b'"',
        b"\\",
        b",",
        b":",
        b"{",
        b"}",
        b"[",
        b"]",
        b"0",
        b"\n",
        b"\xc3",
    ]
    splits = [(message[:index], message[index + 1 :]) for index in range(len(message))]
    mutated = {
        prefix + replacement + suffix
        for prefix, suffix in splits
        for replacement in replacements
    }
    return mutated | {prefix for prefix, _ in splits}


def _parse_reading_strictly(value: bytes) -> tuple:
    """Parse (node_id, occupied) with Python's JSON parser, ignoring trailing data as Spark does."""
    try:
        message, _ = json.JSONDecoder().raw_decode(value.decode().lstrip())
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return None, None
    payload = message.get("payload")
    occupied = str(payload.get("occupied")) if isinstance(payload, dict) else ""
    return message.get("nodeID"), (
        int(occupied) if re.fullmatch(r" *-?\d+ *", occupied) else None
    )


def test_decoding_corrupted_messages_matches_strict_parser(spark):
    messages = [
        b'{"timestamp":"2024-05-14 22:00:00","nodeID":"n1","payload":{"occupied":"1"}}',
        b'{"nodeID": "n1", "payload": {"occupied": 10, "more": [1, {"a": true}]}, "rssi": -7}',
        b'{"payload":["x",{"occupied":1}],"timestamp":{"s":[1]},"nodeID":"n1"}',
        b'{"nodeID":"n1","payload":"offline"}',
    ]
    values = sorted(
        value for message in messages for value in _generate_corrupted_messages(message)
    )
    actual = _decode_values(spark, values, decode_readings, "node_id", "occupied")
    assert actual == {value: _parse_reading_strictly(value) for value in values}


def test_report_numeric_fields_accept_only_json_integers(spark):
    columns = ("carpark_id", "report_time", "occupancy")
    assert _decode_values(spark, REPORT_CASES, decode_reports, *columns) == REPORT_CASES


def test_gateway_is_null_for_non_utf8_key(spark):
    records = [
        record("{}")._replace(record_key=key) for key in (b"gw", b"", b"\xff", None)
    ]
    gateways_df = decode_readings(create_df(spark, records)).select("gateway")
    assert collect_sorted_rows(gateways_df) == [("",), ("gw",), (None,), (None,)]


def test_recovery_accepts_format_variants_but_rejects_invalid_or_ambiguous_messages(
    spark,
):
    recoverable = '{"timestamp":1715724000,"nodeId":"a","Payload":{"OCCUPIED":true}}'
    values = [
        f'[7,{recoverable},{recoverable.replace("true", "false")}]',
        recoverable[:-1],
        recoverable.replace("true", "2"),
        recoverable.replace("1715724000", "1715724000000"),
        recoverable.replace('"nodeId":"a"', '"nodeId":"a","NodeID":"b"'),
    ]
    quarantined_df = validate_readings(
        create_df(spark, map(record, values))
    ).withColumn("lane", F.lit(1))
    recovered_df = recover_quarantined_readings(quarantined_df).select(
        "part_no", "node_id", "occupied", "event_time"
    )
    assert collect_sorted_rows(recovered_df) == [(1, "a", 1, START), (2, "a", 0, START)]


def test_plan_parses_json_once_and_prunes_unused_fields(spark, sample_dir):
    readings_df = valid_readings(read_table(spark, sample_dir, "lane1_records"))
    plan = get_physical_plan(readings_df.select("node_id", "occupied"))
    assert plan.count("from_json") == 1
    assert "as timestamp" not in plan
    assert "ReadSchema: struct<record_value:binary>" in plan


def test_analysis_runs_on_archive_without_parsing_json(spark, awkward_dir):
    stays_df = extract_stays(readings_archive(spark, awkward_dir).filter("lane = 1"))
    assert "from_json" not in get_physical_plan(stays_df)
    assert_results_equal(stays_df, run_reference_query(awkward_dir, "parking_stays"))
