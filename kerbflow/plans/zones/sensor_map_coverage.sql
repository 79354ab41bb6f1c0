WITH heard AS (
    SELECT node_id, count(*) AS message_count, max(broker_time) AS last_heard
    FROM lane_readings
    WHERE lane = 1 AND node_id IS NOT NULL
    GROUP BY ALL
),
sensors AS (
    SELECT
        *,
        translate(trim(node_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS plain_id
    FROM heard
    FULL JOIN (SELECT DISTINCT node_id, true AS is_mapped FROM zone_members) USING (node_id)
)
SELECT
    node_id,
    if(is_mapped, 'never_heard', 'unmapped') AS status,
    coalesce(message_count, 0) AS message_count,
    last_heard,
    (
        SELECT min(other.node_id)
        FROM sensors AS other
        WHERE other.plain_id = own.plain_id
            AND if(own.is_mapped, other.last_heard IS NOT NULL, other.is_mapped)
    ) AS likely_match
FROM sensors AS own
WHERE is_mapped IS NULL OR last_heard IS NULL
