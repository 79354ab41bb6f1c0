WITH senders AS (
    SELECT
        lane, date_trunc('hour', broker_time) AS hour_start, partition_no, gateway,
        count(*) AS records,
        sum(octet_length(record_value)) AS bytes
    FROM lane_readings
    GROUP BY ALL
)
SELECT
    lane, hour_start, partition_no,
    sum(records)::BIGINT AS record_count,
    coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
    first(gateway ORDER BY records DESC, gateway) FILTER (gateway IS NOT NULL) AS top_gateway,
    coalesce(max(records) FILTER (gateway IS NOT NULL), 0) AS top_gateway_records,
    sum(records) / sum(sum(records)) OVER (PARTITION BY lane, hour_start) AS lane_share
FROM senders
GROUP BY lane, hour_start, partition_no
