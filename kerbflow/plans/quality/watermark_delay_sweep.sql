WITH trials AS (
    SELECT lane, unnest([10, 5000, 60000, 300000, 1800000]) AS delay_ms
    FROM (VALUES (2), (3)) AS lanes (lane)
)
SELECT
    lane, delay_ms,
    count(event_time) AS reading_count,
    count(*) FILTER (lag_ms >= delay_ms) AS late_count,
    count(*) FILTER (lag_ms >= delay_ms AND occupied = 1) AS late_taken,
    count(DISTINCT event_time) FILTER (lag_ms >= delay_ms) AS instants_hit
FROM trials LEFT JOIN lagging_readings USING (lane)
GROUP BY ALL
