WITH traffic AS (
    SELECT
        node_id, count(*) AS messages, count(*) FILTER (NOT is_valid) AS invalid,
        count(DISTINCT processing_time) AS minutes
    FROM lane_readings
    WHERE lane = 1
    GROUP BY ALL
),
spans AS (
    SELECT
        *,
        count(*) FILTER (run_no > 1) OVER (
            PARTITION BY node_id ORDER BY epoch_us(first_at)
            RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING
        ) AS changes_ahead
    FROM live_runs
),
steadiness AS (
    SELECT
        node_id, count(*) - 1 AS changes, max(changes_ahead) AS peak,
        max(date_diff('microsecond', first_at, last_at)) / 1e6 AS steady
    FROM spans
    GROUP BY ALL
)
SELECT
    node_id,
    coalesce(messages, 0) AS message_count,
    coalesce(invalid, 0) AS invalid_count,
    coalesce(minutes, 0) AS minutes_heard,
    coalesce(changes, 0) AS change_count,
    coalesce(peak, 0) AS peak_changes,
    coalesce(steady, 0) AS longest_steady_seconds
FROM (SELECT DISTINCT node_id FROM zone_members)
LEFT JOIN traffic USING (node_id)
LEFT JOIN steadiness USING (node_id)
