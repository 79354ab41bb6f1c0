WITH steps AS (
    SELECT
        node_id, date_trunc('hour', broker_time) AS hour_start,
        occupied - lag(occupied) OVER (PARTITION BY node_id ORDER BY arrival) AS step
    FROM lane_readings
    WHERE lane = 1 AND is_valid
),
sized AS (SELECT *, count(*) OVER (PARTITION BY zone_id) AS member_count FROM zone_members)
SELECT
    zone_id, hour_start, count(*) FILTER (step = 1) AS arrivals,
    count(*) FILTER (step = -1) AS departures,
    member_count, arrivals / member_count AS turnover
FROM steps JOIN sized USING (node_id)
GROUP BY zone_id, hour_start, member_count
