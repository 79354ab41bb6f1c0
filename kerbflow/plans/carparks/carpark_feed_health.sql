WITH instants AS (
    SELECT carpark_id, report_time, count(*) AS copies, count(DISTINCT occupancy) AS versions
    FROM complete_reports
    GROUP BY ALL
),
sent AS (
    SELECT
        carpark_id, sum(copies) AS reports, count(*) AS times,
        count(*) FILTER (versions > 1) AS corrected, max(report_time) AS last_report
    FROM instants
    GROUP BY ALL
),
covered AS (
    SELECT
        carpark_id, count(*) AS hours,
        date_diff('hour', min(hour_start), max(hour_start)) + 1 AS hours_spanned,
        count(*) FILTER (peak > capacity) AS over_capacity
    FROM hourly_peaks LEFT JOIN carparks USING (carpark_id)
    GROUP BY carpark_id
)
SELECT
    carpark_id,
    CASE
        WHEN carparks.carpark_id IS NULL THEN 'unregistered'
        WHEN reports IS NULL THEN 'never_reported'
        ELSE 'reporting'
    END AS status,
    coalesce(reports, 0)::BIGINT AS report_count,
    coalesce(reports - times, 0)::BIGINT AS repeat_count,
    coalesce(corrected, 0) AS corrected_count,
    coalesce(hours, 0) AS hours_covered,
    coalesce(hours_spanned - hours, 0) AS hours_missing,
    coalesce(over_capacity, 0) AS hours_over_capacity,
    last_report
FROM sent JOIN covered USING (carpark_id) FULL JOIN carparks USING (carpark_id)
