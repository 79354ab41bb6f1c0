WITH outages AS (
    SELECT
        gateway, last_at AS last_heard,
        lead(first_at) OVER (PARTITION BY gateway ORDER BY first_at) AS heard_again
    FROM gateway_sessions_stream
    QUALIFY heard_again IS NOT NULL
        OR last_at + INTERVAL 90 SECONDS < (SELECT max(broker_time) FROM lane_readings WHERE lane = 1)
),
served AS (
    SELECT gateway, zone_id, count(DISTINCT node_id) AS dark_slots
    FROM lane_readings JOIN zone_members USING (node_id)
    WHERE lane = 1
    GROUP BY ALL
),
zones AS (SELECT zone_id, count(*) AS member_count FROM zone_members GROUP BY ALL)
SELECT
    gateway, last_heard, heard_again, zone_id, dark_slots, dark_slots / member_count AS dark_share
FROM outages JOIN served USING (gateway) JOIN zones USING (zone_id)
