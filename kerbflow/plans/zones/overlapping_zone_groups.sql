WITH RECURSIVE links AS (
    SELECT DISTINCT a.zone_id AS near, b.zone_id AS far
    FROM zone_members AS a JOIN zone_members AS b USING (node_id)
),
reachable (zone_id, other) AS (
    SELECT near, far FROM links
    UNION
    SELECT zone_id, far FROM reachable JOIN links ON other = near
),
areas AS (SELECT zone_id, min(other) AS area_id FROM reachable GROUP BY ALL),
sizes AS (
    SELECT area_id, count(DISTINCT zone_id) AS area_zones, count(DISTINCT node_id) AS area_sensors
    FROM areas JOIN zone_members USING (zone_id)
    GROUP BY ALL
)
SELECT zone_id, area_id, area_zones, area_sensors FROM areas JOIN sizes USING (area_id)
