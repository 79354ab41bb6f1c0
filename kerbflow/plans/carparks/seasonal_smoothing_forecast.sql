WITH RECURSIVE numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY carpark_id ORDER BY hour_start) AS peak_no,
        count(*) OVER (PARTITION BY carpark_id) AS peak_count
    FROM hourly_peaks
),
smoothed (carpark_id, used, level, terms) AS (
    SELECT
        carpark_id, 0::BIGINT, peak::DOUBLE,
        [0::DOUBLE FOR h IN range(24)] FROM numbered WHERE peak_no = 1
    UNION ALL
    SELECT
        carpark_id, peak_no, level + 0.05::DOUBLE * error,
        [
            if(h = hour(hour_start), terms[h + 1] + 0.3::DOUBLE * error, terms[h + 1])
            FOR h IN range(24)
        ]
    FROM (
        SELECT numbered.*, level, terms, peak - level - terms[hour(hour_start) + 1] AS error
        FROM smoothed
        JOIN numbered ON smoothed.carpark_id = numbered.carpark_id AND peak_no = used + 1
    )
),
ahead AS (
    SELECT smoothed.*, hour_start + to_hours(unnest(range(1, 25))) AS hour_start
    FROM smoothed JOIN numbered ON smoothed.carpark_id = numbered.carpark_id AND peak_no = used
    WHERE used = peak_count
)
SELECT
    carpark_id, hour_start, greatest(level + terms[hour(hour_start) + 1], 0) AS forecast,
    used AS peaks_used
FROM ahead
