-- The distinct pairs of sensor and zone.
SELECT DISTINCT node_id, zone_id
FROM zone_entries
WHERE node_id IS NOT NULL AND zone_id IS NOT NULL
