WITH marked AS (
    SELECT
        *,
        max(event_time) FILTER (broker_time <= cut) OVER () - INTERVAL 10 MILLISECONDS
            AS first_mark,
        max(event_time) OVER () - INTERVAL 10 MILLISECONDS AS final_mark
    FROM halved_readings
    WHERE lane = 2
)
SELECT
    1 AS carpark_id, event_time, sum(occupied)::INTEGER AS slot_occupancy,
    if(event_time <= first_mark, 1, 2) AS published_in
FROM marked
WHERE event_time <= final_mark
    AND (broker_time <= cut OR first_mark IS NULL OR event_time > first_mark)
GROUP BY event_time, first_mark
