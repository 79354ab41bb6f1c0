WITH candidates AS (
    SELECT near.carpark_id, hour_start, other_id, distance_m, capacity - peak AS free_slots
    FROM nearby_carparks AS near JOIN registered_peaks ON other_id = registered_peaks.carpark_id
    WHERE 10::BIGINT * peak <= 7::BIGINT * capacity
)
SELECT
    carpark_id, hour_start,
    count(other_id) OVER (PARTITION BY carpark_id, hour_start) AS candidate_count,
    other_id AS alternative_id, distance_m, free_slots
FROM registered_peaks LEFT JOIN candidates USING (carpark_id, hour_start)
WHERE is_full AND isfinite(east_m) AND isfinite(north_m)
QUALIFY row_number() OVER (PARTITION BY carpark_id, hour_start ORDER BY distance_m, other_id) = 1
