SELECT
    node_id, event_time, lane, occupied, broker_time,
    count(*) OVER copies AS copy_count,
    count(DISTINCT occupied) OVER copies = 2 AS conflicting
FROM lane_readings
WHERE is_valid AND event_time IS NOT NULL
WINDOW copies AS (PARTITION BY node_id, event_time)
QUALIFY row_number() OVER (PARTITION BY node_id, event_time ORDER BY lane, arrival) = 1
