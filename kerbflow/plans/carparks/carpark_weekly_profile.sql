SELECT
    carpark_id, isodow(hour_start)::INTEGER AS iso_weekday,
    hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS week_count, sum(peak) / sum(capacity) AS mean_fill,
    median(peak::DOUBLE) AS median_peak,
    count(*) FILTER (is_full) / count(*) AS full_share
FROM registered_peaks
GROUP BY ALL
