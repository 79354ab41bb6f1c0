WITH paused AS (
    SELECT *, broker_time - lag(broker_time) OVER (PARTITION BY gateway ORDER BY arrival) AS pause
    FROM lane_readings
    WHERE lane = 1 AND gateway IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 90 SECONDS) OVER (PARTITION BY gateway ORDER BY arrival)
            AS session_no
    FROM paused
)
SELECT
    gateway, min(broker_time) AS first_at, max(broker_time) AS last_at, count(*) AS record_count,
    count(*) FILTER (is_valid) AS valid_count
FROM numbered
GROUP BY gateway, session_no
