"""Builders for small synthetic tables and broker records."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbflow.schemas import BROKER_RECORD_SCHEMA, TABLE_SCHEMAS

START = datetime(2024, 5, 14, 22, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offsets = count()


class Record(NamedTuple):
    record_offset: int
    partition_no: int
    topic: str
    broker_time: datetime
    timestamp_type: int
    record_key: bytes | None
    record_value: bytes | None

    def arrival(self) -> tuple:
        return self.broker_time, self.partition_no, self.record_offset


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def record(value: str | bytes | None, arrival: datetime = START) -> Record:
    """Build a record with the next offset, so ties on broker time resolve in creation order."""
    value_bytes = value.encode() if isinstance(value, str) else value
    return Record(next(_offsets), 0, "topic", arrival, 1, b"gateway", value_bytes)


def make_reading(
    node_id: str,
    occupied: object,
    event_time: datetime,
    arrival: datetime | None = None,
) -> Record:
    """Build a slot reading record. ``arrival`` defaults to ``event_time``."""
    message = {
        "timestamp": event_time.isoformat(timespec="milliseconds"),
        "nodeID": node_id,
        "payload": {"occupied": occupied},
    }
    return record(json.dumps(message), arrival or event_time)


def make_report(carpark_id: int, occupancy: int, event_time: datetime) -> Record:
    """Build a car park total record that supersedes earlier ones for the same event time."""
    timestamp = event_time.isoformat(timespec="milliseconds")
    message = {
        "carparkID": carpark_id,
        "event-time": timestamp,
        "slotOccupancy": occupancy,
    }
    return record(json.dumps(message))


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = BROKER_RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_file_atomically(
    folder: Path, rows: Iterable[Sequence], schema: str = BROKER_RECORD_SCHEMA
) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, schema), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append rows to the given tables in ``folder``. Other missing tables are created empty."""
    for name, schema in TABLE_SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            write_file_atomically(path, tables.get(name, []), schema)
    return str(folder)
