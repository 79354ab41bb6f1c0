"""Explicit schemas for all inputs. Schema inference is never used."""

# A broker record, both as stored and as passed from every source to the operators.
BROKER_RECORD_SCHEMA = (
    "record_offset bigint, partition_no int, topic string, broker_time timestamp, "
    "timestamp_type int, record_key binary, record_value binary"
)

# The ``timestamp_type`` of a record timestamped by the producer rather than the broker.
TIMESTAMP_TYPE_CREATE_TIME = 0

# Sort key for arrival order. It is unique within a topic.
ARRIVAL_ORDER = ("broker_time", "partition_no", "record_offset")

# A gateway message for one slot. Timestamp and occupancy flag formats vary between gateways, so
# both are read as strings and parsed later.
SLOT_MESSAGE_SCHEMA = (
    "timestamp string, nodeID string, payload struct<occupied: string>"
)

# A car park's total occupancy message. Each feed populates one of the two time fields.
TOTAL_MESSAGE_SCHEMA = (
    "carparkID bigint, `event-time` string, `processing-time` string, slotOccupancy int"
)

# One line of the zone file, with columns matched by position.
ZONE_ENTRY_SCHEMA = "node_id string, zone_id int"

# The tables in a data directory, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "lane1_records": BROKER_RECORD_SCHEMA,
    "lane2_records": BROKER_RECORD_SCHEMA,
    "lane3_records": BROKER_RECORD_SCHEMA,
    "feed_records": BROKER_RECORD_SCHEMA,
    "zone_map_lines": "csv_line string",
    "zone_map_edits": (
        "edit_id bigint, edited_at timestamp, node_id string, zone_id int, remark string"
    ),
    "sensor_checks": (
        "check_id bigint, node_id string, checked_at timestamp, faulty boolean, remark string"
    ),
    "carparks": (
        "carpark_id bigint, carpark_name string, district string, capacity int, "
        "east_m double, north_m double"
    ),
}
