WITH delays AS (
    SELECT
        gateway, event_time,
        date_diff('microsecond', event_time, broker_time) / 1e6 AS delay,
        lag(event_time) OVER (PARTITION BY gateway ORDER BY arrival) AS stamp_before
    FROM lane_readings
    WHERE lane = 1 AND event_time IS NOT NULL
)
SELECT
    gateway,
    count(*) AS reading_count,
    median(delay) AS median_delay_seconds,
    count(*) FILTER (delay < 0) AS ahead_count,
    count(*) FILTER (event_time <> date_trunc('minute', event_time)) AS off_minute_count,
    count(*) FILTER (event_time < stamp_before) AS step_back_count
FROM delays
GROUP BY ALL
