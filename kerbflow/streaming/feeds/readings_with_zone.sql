SELECT partition_no, record_offset, broker_time, node_id, occupied, zone_id
FROM lane_readings JOIN zone_entries USING (node_id)
WHERE lane = 1
