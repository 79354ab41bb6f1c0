WITH marked AS (
    SELECT
        *,
        event_time BETWEEN broker_time - INTERVAL 1 HOUR AND broker_time + INTERVAL 1 MINUTE
            AS is_believed
    FROM lane_readings
    WHERE lane = 1 AND is_valid
)
SELECT
    date_trunc('minute', if(is_believed, event_time, broker_time)) AS minute_start,
    count(*) AS reading_count,
    count(*) FILTER (is_believed IS NOT TRUE) AS restamped_count,
    sum(occupied)::BIGINT AS slot_occupancy
FROM marked
GROUP BY ALL
