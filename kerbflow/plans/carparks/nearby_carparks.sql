-- Ordered pairs of different car parks at most 1000 metres apart.
WITH placed AS (SELECT * FROM carparks WHERE isfinite(east_m) AND isfinite(north_m))
SELECT
    a.carpark_id, b.carpark_id AS other_id,
    sqrt((a.east_m - b.east_m) ** 2 + (a.north_m - b.north_m) ** 2) AS distance_m
FROM placed AS a JOIN placed AS b ON b.east_m BETWEEN a.east_m - 1001 AND a.east_m + 1001
WHERE a.carpark_id <> b.carpark_id AND distance_m <= 1000
