SELECT
    lane, partition_no, record_offset, broker_time, broker_time::DATE AS arrival_date,
    gateway, node_id, occupied, event_time
FROM lane_readings
