SELECT
    lane, arrival_date,
    count(*) AS record_count,
    count(DISTINCT node_id) AS sensor_count,
    min(broker_time) AS first_at,
    max(broker_time) AS last_at
FROM readings_archive
GROUP BY ALL
