-- The totals of the five feeds as the JSON text that is published.
WITH stamped AS (
    SELECT *, strftime(total_time, '"%Y-%m-%dT%H:%M:%S.%gZ"') AS stamp FROM occupancy_app
)
SELECT
    feed, total_time, key,
    CASE feed
        WHEN 'zone_display' THEN concat(
            '{"processing-time":', stamp, ',"zoneID":' || key, ',"zoneOccupancy":' || total, '}'
        )
        WHEN 'led_display' THEN concat('{"nodeID":"', key, '"', ',"text":" ' || total || '  "', '}')
        ELSE concat(
            '{"carparkID":1,', if(feed = 'total_1', '"processing-time":', '"event-time":'), stamp,
            ',"slotOccupancy":' || total, '}'
        )
    END AS value
FROM stamped
