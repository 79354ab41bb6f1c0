WITH links AS (
    SELECT node_id, gateway, count(*) AS messages
    FROM lane_readings
    WHERE lane = 1 AND node_id IS NOT NULL AND gateway IS NOT NULL
    GROUP BY ALL
),
homes AS (
    SELECT gateway, zone_id, count(*) / sum(count(*)) OVER (PARTITION BY gateway) AS neighbour_share
    FROM links JOIN zone_members USING (node_id)
    GROUP BY gateway, zone_id
    QUALIFY row_number() OVER (PARTITION BY gateway ORDER BY count(*) DESC, zone_id) = 1
),
strays AS (
    SELECT node_id, (sum(messages) OVER (PARTITION BY node_id))::BIGINT AS message_count, gateway
    FROM links ANTI JOIN zone_members USING (node_id)
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY messages DESC, gateway) = 1
)
SELECT node_id, message_count, gateway, zone_id, neighbour_share
FROM strays LEFT JOIN homes USING (gateway)
