-- Every record of the three lanes with its reading. Times are plain UTC timestamps.
WITH records AS (
    SELECT 1 AS lane, * FROM lane1_records
    UNION ALL BY NAME SELECT 2 AS lane, * FROM lane2_records
    UNION ALL BY NAME SELECT 3 AS lane, * FROM lane3_records
),
messages AS (
    SELECT
        lane, partition_no, record_offset, record_value,
        make_timestamp(epoch_us(broker_time)) AS broker_time,
        try(decode(record_key)) AS gateway,
        try(decode(record_value)) AS body,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS message
    FROM records
),
fields AS (
    SELECT
        *,
        json_extract_string(message, '$.nodeID') AS node_id,
        json_extract_string(message, '$.payload.occupied') AS flag,
        json_extract_string(message, '$.timestamp') AS stamp
    FROM messages
)
SELECT
    lane, partition_no, record_offset, record_value, broker_time, gateway, message, node_id,
    CASE WHEN regexp_full_match(flag, ' *[+-]?\d+ *') THEN try_cast(flag AS INTEGER) END
        AS occupied,
    CASE
        WHEN regexp_full_match(
            stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?'
        )
        THEN make_timestamp(epoch_us(try_cast(
            stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
        )))
    END AS event_time,
    coalesce(node_id IS NOT NULL AND occupied IN (0, 1), false) AS is_valid,
    date_trunc('minute', broker_time) + INTERVAL 1 MINUTE AS processing_time,
    (broker_time, partition_no, record_offset) AS arrival
FROM fields
