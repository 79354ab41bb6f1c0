SELECT node_id, zone_id, edit_id
FROM sensor_edits
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND zone_id IS NOT NULL
UNION ALL
SELECT node_id, zone_id, NULL FROM zone_members ANTI JOIN sensor_edits USING (node_id)
