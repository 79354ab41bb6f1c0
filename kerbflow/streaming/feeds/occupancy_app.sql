WITH minutes AS (
    SELECT processing_time, sum(occupied)::INTEGER AS total
    FROM lane_readings
    WHERE lane = 1
    GROUP BY ALL
),
instants AS (
    SELECT lane, event_time, sum(occupied)::INTEGER AS total
    FROM lane_readings
    WHERE lane > 1
    GROUP BY ALL
)
SELECT
    'zone_display' AS feed, zone_id::VARCHAR AS key, processing_time AS total_time,
    sum(occupied)::INTEGER AS total
FROM lane_readings JOIN zone_entries USING (node_id)
WHERE lane = 1
GROUP BY zone_id, processing_time
UNION ALL
SELECT 'led_display', '80:7d:3a:f3:91:c0', processing_time, total FROM minutes
UNION ALL
SELECT 'total_1', '1', processing_time, total FROM minutes
QUALIFY processing_time <= max(processing_time) OVER () - INTERVAL 5 SECONDS
UNION ALL
SELECT 'total_' || lane, '1', event_time, total FROM instants
QUALIFY event_time <= max(event_time) OVER (PARTITION BY lane) - INTERVAL 10 MILLISECONDS
