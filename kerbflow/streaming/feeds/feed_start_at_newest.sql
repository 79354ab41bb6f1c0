SELECT 1 AS carpark_id, event_time, sum(occupied)::INTEGER AS slot_occupancy
FROM halved_readings
WHERE lane = 3 AND broker_time > cut
GROUP BY event_time
QUALIFY event_time <= max(event_time) OVER () - INTERVAL 10 MILLISECONDS
