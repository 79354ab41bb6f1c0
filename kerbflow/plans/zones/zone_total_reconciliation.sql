WITH listed AS (
    SELECT processing_time, coalesce(occupied, 0) AS flag, coalesce(entry_count, 0) AS k
    FROM lane_readings
    LEFT JOIN (SELECT node_id, count(*) AS entry_count FROM zone_entries GROUP BY ALL)
        USING (node_id)
    WHERE lane = 1
)
SELECT
    processing_time,
    sum(flag)::BIGINT AS carpark_total,
    sum(flag * k)::BIGINT AS zones_total,
    sum(if(k = 0, flag, 0))::BIGINT AS unmapped_total,
    sum(if(k > 1, flag * (k - 1), 0))::BIGINT AS double_counted
FROM listed
GROUP BY ALL
