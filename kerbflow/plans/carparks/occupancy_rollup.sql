WITH grouped AS (
    SELECT
        'carpark' AS group_level, district, carpark_id, hour_start, peak,
        capacity FROM registered_peaks
    UNION ALL SELECT 'district', district, NULL, hour_start, peak, capacity FROM registered_peaks
    UNION ALL SELECT 'all', NULL, NULL, hour_start, peak, capacity FROM registered_peaks
),
hours AS (
    SELECT
        group_level, district, carpark_id, hour_start,
        count(*) AS peaks, sum(peak) AS demand, sum(capacity) AS slots
    FROM grouped
    GROUP BY ALL
)
SELECT
    group_level, hour_start::DATE AS report_date, district, carpark_id,
    sum(peaks)::BIGINT AS carpark_hours,
    sum(demand) / sum(slots) AS utilisation,
    max(demand)::BIGINT AS peak_demand,
    first(hour_start ORDER BY demand DESC, hour_start) AS peak_hour
FROM hours
GROUP BY group_level, report_date, district, carpark_id
