WITH once AS (
    SELECT DISTINCT node_id, event_time, occupied
    FROM lane_readings
    WHERE lane = 3 AND is_valid AND event_time IS NOT NULL
)
SELECT
    date_trunc('minute', event_time) AS minute_start, count(*) AS reading_count,
    sum(occupied)::BIGINT AS slot_occupancy
FROM once
WHERE minute_start + INTERVAL 1 MINUTE
    <= (SELECT max(event_time) FROM once) - INTERVAL 10 MILLISECONDS
GROUP BY ALL
