WITH RECURSIVE pairs AS (
    SELECT a.zone_id, a.taken AS here, b.taken AS there, count(*) AS seen
    FROM live_zone_minutes AS a JOIN live_zone_minutes AS b
        ON a.zone_id = b.zone_id AND b.minute_start = a.minute_start + INTERVAL 1 MINUTE
    GROUP BY ALL
),
chain AS (
    SELECT
        zone_id, here, coalesce(there, here) AS there,
        coalesce(seen / sum(seen) OVER (PARTITION BY zone_id, here), 1) AS chance
    FROM (SELECT DISTINCT zone_id, taken AS here FROM live_zone_minutes)
    LEFT JOIN pairs USING (zone_id, here)
),
ahead (moves, zone_id, state, mean, room) AS (
    SELECT DISTINCT
        0, zone_id, here, here::DOUBLE, (here < max(here) OVER (PARTITION BY zone_id))::DOUBLE
    FROM chain
    UNION ALL
    SELECT moves + 1, chain.zone_id, here, sum(chance * mean), sum(chance * room)
    FROM chain JOIN ahead ON chain.zone_id = ahead.zone_id AND there = state
    WHERE moves < 15
    GROUP BY moves, chain.zone_id, here
)
SELECT zone_id, state::INTEGER AS taken_now, mean AS expected_taken, room AS chance_of_room
FROM ahead
WHERE moves = 15
