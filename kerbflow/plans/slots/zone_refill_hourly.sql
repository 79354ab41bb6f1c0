SELECT
    zone_id, date_trunc('hour', first_at) AS hour_start,
    count(*) AS departures,
    count(next_at) AS refills,
    count(*) FILTER (next_at <= first_at + INTERVAL 5 MINUTES) AS quick_refills,
    avg(epoch_us(next_at) - epoch_us(first_at)) / 1e6 AS mean_wait_seconds
FROM live_runs JOIN zone_members USING (node_id)
WHERE occupied = 0 AND run_no > 1
GROUP BY ALL
