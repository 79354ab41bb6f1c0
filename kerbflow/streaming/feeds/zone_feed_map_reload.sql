WITH live AS (SELECT * FROM halved_readings WHERE lane = 1),
deciding AS (
    SELECT node_id, zone_id
    FROM sensor_edits
    WHERE edited_at <= (SELECT max(cut) FROM live)
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
maps AS (
    SELECT false AS is_new, node_id, zone_id FROM zone_entries
    UNION ALL SELECT true, node_id, zone_id FROM zone_entries ANTI JOIN deciding USING (node_id)
    UNION ALL SELECT true, node_id, zone_id FROM deciding WHERE zone_id IS NOT NULL
)
SELECT processing_time, zone_id, sum(occupied)::INTEGER AS zone_occupancy
FROM live JOIN maps ON live.node_id = maps.node_id AND is_new = (broker_time > cut)
GROUP BY ALL
