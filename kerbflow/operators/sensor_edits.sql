-- The distinct edits that name a sensor.
SELECT DISTINCT edit_id, make_timestamp(epoch_us(edited_at)) AS edited_at, node_id, zone_id
FROM zone_map_edits
WHERE node_id IS NOT NULL
