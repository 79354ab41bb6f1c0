SELECT
    event_time,
    count(*) FILTER (lag_ms >= 10) AS late_count,
    (sum(occupied) FILTER (lag_ms IS NULL OR lag_ms < 10))::BIGINT AS on_time_total,
    sum(occupied)::BIGINT AS corrected_total,
    if(late_count < count(*), 'update', 'insert') AS action
FROM lagging_readings
WHERE lane = 2
GROUP BY event_time
HAVING late_count > 0
