SELECT
    a.carpark_id AS carpark_a, b.carpark_id AS carpark_b, distance_m, count(*) AS shared_hours,
    if(min(a.peak) < max(a.peak) AND min(b.peak) < max(b.peak), corr(a.peak, b.peak), NULL)
        AS correlation
FROM nearby_carparks AS near
JOIN hourly_peaks AS a ON a.carpark_id = near.carpark_id
JOIN hourly_peaks AS b ON b.carpark_id = near.other_id AND a.hour_start = b.hour_start
WHERE near.carpark_id < near.other_id
GROUP BY carpark_a, carpark_b, distance_m
HAVING shared_hours >= 24
