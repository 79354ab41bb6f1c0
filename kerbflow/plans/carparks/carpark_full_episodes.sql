WITH marked AS (
    SELECT
        *, hour_start - lag(hour_start) OVER (PARTITION BY carpark_id ORDER BY hour_start) AS pause
    FROM registered_peaks
    WHERE is_full
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 1 HOUR) OVER (PARTITION BY carpark_id ORDER BY hour_start)
            AS episode
    FROM marked
),
episodes AS (
    SELECT
        carpark_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
        count(*) AS hour_count, max(peak) AS top_occupancy
    FROM numbered
    GROUP BY carpark_id, episode
)
SELECT episodes.*, peak IS NOT NULL AS end_seen
FROM episodes
LEFT JOIN hourly_peaks ON episodes.carpark_id = hourly_peaks.carpark_id AND ended_at = hour_start
