WITH hours AS (
    SELECT
        carpark_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_peaks
    GROUP BY carpark_id
),
bracketed AS (
    SELECT
        hours.*, earlier.peak AS low, later.peak AS high,
        date_diff('hour', earlier.hour_start, hours.hour_start) AS step,
        date_diff('hour', earlier.hour_start, later.hour_start) AS distance
    FROM hours
    ASOF JOIN hourly_peaks AS earlier
        ON hours.carpark_id = earlier.carpark_id AND hours.hour_start >= earlier.hour_start
    ASOF JOIN hourly_peaks AS later
        ON hours.carpark_id = later.carpark_id AND hours.hour_start <= later.hour_start
)
SELECT
    carpark_id, hour_start,
    CASE WHEN step = 0 THEN low WHEN distance <= 7 THEN low + (high - low) * step / distance END
        AS occupancy,
    CASE WHEN step = 0 THEN 'reported' WHEN distance <= 7 THEN 'interpolated' ELSE 'missing' END
        AS origin
FROM bracketed
