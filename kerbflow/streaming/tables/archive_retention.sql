WITH aged AS (
    SELECT *, broker_time::DATE < max(broker_time::DATE) OVER () AS is_expired FROM lane_readings
)
SELECT
    lane, node_id, date_trunc('hour', broker_time) AS hour_start,
    if(is_expired, 'summary', 'readings') AS kept_as,
    count(*) AS reading_count,
    count(*) FILTER (occupied = 1) AS taken_count,
    count(*) FILTER (occupied = 0) AS free_count,
    arg_max(occupied, arrival) FILTER (occupied IN (0, 1)) AS last_occupied
FROM aged
GROUP BY ALL
