WITH own AS (
    SELECT 1::BIGINT AS carpark_id, processing_time AS report_time, sum(occupied) AS occupancy
    FROM lane_readings
    WHERE lane = 1
    GROUP BY processing_time
    QUALIFY processing_time < max(processing_time) OVER ()
),
candidates AS (
    SELECT carpark_id, report_time, occupancy::INTEGER AS occupancy, 1 AS tier
    FROM own
    WHERE occupancy BETWEEN 0 AND 2147483647
    UNION ALL
    SELECT carpark_id, report_time, occupancy, 2 FROM feed_history_store
),
history AS (
    SELECT carpark_id, report_time, arg_min(occupancy, tier) AS occupancy
    FROM candidates
    GROUP BY ALL
)
SELECT
    carpark_id, date_trunc('hour', report_time) AS hour_start, count(*) AS report_count,
    max(occupancy) AS peak, avg(occupancy) AS mean_occupancy
FROM history
GROUP BY ALL
