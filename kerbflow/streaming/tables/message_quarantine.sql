SELECT
    lane, partition_no, record_offset, gateway,
    CASE
        WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
        WHEN message IS NULL THEN 'not_object'
        WHEN node_id IS NULL THEN 'no_node'
        WHEN occupied IS NULL THEN 'no_occupied'
        WHEN occupied NOT IN (0, 1) THEN 'fault_code'
        ELSE 'no_time'
    END AS reason,
    coalesce(octet_length(record_value), 0)::INTEGER AS value_bytes
FROM lane_readings
WHERE NOT is_valid OR event_time IS NULL
