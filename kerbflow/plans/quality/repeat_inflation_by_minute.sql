WITH ranked AS (
    SELECT
        *,
        is_valid AND 1 = row_number() OVER (
            PARTITION BY processing_time, node_id, is_valid ORDER BY arrival DESC
        ) AS is_last
    FROM lane_readings
    WHERE lane = 1
)
SELECT
    processing_time,
    count(*) AS message_count,
    coalesce(sum(occupied), 0)::BIGINT AS message_total,
    count(DISTINCT node_id) FILTER (is_valid) AS sensor_count,
    count(*) FILTER (is_last AND occupied = 1) AS taken_slots,
    message_total - taken_slots AS excess
FROM ranked
GROUP BY processing_time
