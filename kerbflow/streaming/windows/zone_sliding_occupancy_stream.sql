WITH windowed AS (
    SELECT
        zone_id, occupied,
        time_bucket(INTERVAL 5 MINUTES, broker_time) - to_minutes(unnest([0, 5, 10]))
            AS window_start
    FROM lane_readings JOIN zone_members USING (node_id)
    WHERE lane = 1 AND is_valid
)
SELECT
    zone_id, window_start, count(*) AS reading_count, sum(occupied)::BIGINT AS taken_count,
    avg(occupied) AS taken_share
FROM windowed
GROUP BY ALL
