SELECT
    node_id,
    a.partition_no AS lane2_partition, a.record_offset AS lane2_offset,
    a.event_time AS lane2_time, a.occupied AS lane2_occupied,
    b.partition_no AS lane3_partition, b.record_offset AS lane3_offset,
    b.event_time AS lane3_time, b.occupied AS lane3_occupied
FROM lane_readings AS a JOIN lane_readings AS b USING (node_id)
WHERE a.lane = 2 AND b.lane = 3 AND a.is_valid AND b.is_valid AND a.occupied <> b.occupied
    AND abs(date_diff('microsecond', a.event_time, b.event_time)) <= 30000000
