-- The mean fill per hour of the working day, of the car parks that have all 24 hours.
WITH hours AS (
    SELECT carpark_id, hour(hour_start) AS hour_of_day, avg(peak / capacity) AS fill
    FROM registered_peaks
    WHERE isodow(hour_start) <= 5
    GROUP BY ALL
)
SELECT carpark_id, avg(fill) AS mean_fill, list(fill ORDER BY hour_of_day) AS profile
FROM hours
GROUP BY carpark_id
HAVING count(*) = 24
