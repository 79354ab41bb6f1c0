SELECT node_id, occupied, event_time, broker_time, gateway
FROM lane_readings
WHERE lane = 1 AND is_valid AND event_time <= broker_time + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY event_time DESC, arrival DESC) = 1
