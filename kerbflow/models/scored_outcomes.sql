-- The totals that arrived in the feed's last week, and whether the hour after theirs was full.
SELECT
    partition_no, record_offset, reports.carpark_id, report_time,
    10::BIGINT * occupancy >= 9::BIGINT * carparks.capacity AS is_full_now,
    later.is_full AS was_full
FROM complete_reports AS reports
JOIN carparks ON carparks.carpark_id = reports.carpark_id AND carparks.capacity > 0
LEFT JOIN registered_peaks AS later
    ON later.carpark_id = reports.carpark_id
    AND later.hour_start = date_trunc('hour', report_time) + INTERVAL 1 HOUR
WHERE epoch_us(broker_time + INTERVAL 7 DAYS)
    >= (SELECT max(epoch_us(broker_time)) FROM feed_records)
