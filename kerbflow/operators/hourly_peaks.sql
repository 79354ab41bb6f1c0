-- Each car park's greatest occupancy per clock hour, after corrections.
SELECT carpark_id, date_trunc('hour', report_time) AS hour_start, max(occupancy) AS peak
FROM feed_history_store
GROUP BY ALL
