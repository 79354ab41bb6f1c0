SELECT event_time, zone_id, sum(occupied)::INTEGER AS zone_occupancy
FROM lane_readings JOIN zone_entries USING (node_id)
WHERE lane = 2
GROUP BY event_time, zone_id
QUALIFY event_time <= max(event_time) OVER () - INTERVAL 10 MILLISECONDS
