SELECT
    node_id,
    count(*) AS entry_count,
    count(DISTINCT zone_id) AS zone_count,
    count(*) FILTER (zone_id IS NULL) AS no_zone_count,
    entry_count - zone_count - least(no_zone_count, 1) AS repeat_count,
    coalesce(node_id <> trim(node_id, ' '), false) AS padded
FROM zone_entries
GROUP BY node_id
HAVING node_id IS NULL OR entry_count > 1 OR no_zone_count > 0 OR padded
