SELECT processing_time, zone_id, count(*) AS reading_count, sum(occupied)::BIGINT AS zone_occupancy
FROM lane_readings JOIN zone_assignment_history USING (node_id)
WHERE lane = 1
    AND (valid_from IS NULL OR valid_from <= broker_time)
    AND (valid_to IS NULL OR broker_time < valid_to)
GROUP BY ALL
