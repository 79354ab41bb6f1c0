WITH parsed AS (
    SELECT
        lane, partition_no, record_offset, reason,
        try(decode(record_value)) AS body,
        CASE WHEN json_valid(body) THEN body::JSON END AS whole,
        if(json_type(whole) = 'ARRAY', json_extract(whole, '$[*]'), [whole]) AS parts
    FROM message_quarantine JOIN lane_readings USING (lane, partition_no, record_offset)
),
messages AS (
    SELECT
        lane, partition_no, record_offset, reason,
        unnest(range(len(parts)))::INTEGER AS part_no,
        unnest(parts) AS part
    FROM parsed
),
fields AS (
    SELECT
        *,
        [part ->> name FOR name IN json_keys(part) IF lower(name) = 'nodeid'] AS ids,
        [part ->> name FOR name IN json_keys(part) IF lower(name) = 'timestamp'] AS stamps,
        [json_extract(part, name) FOR name IN json_keys(part) IF lower(name) = 'payload'] AS loads
    FROM messages
),
texts AS (
    SELECT
        *,
        [loads[1] ->> name FOR name IN json_keys(loads[1]) IF lower(name) = 'occupied'] AS flags,
        flags[1] AS flag,
        stamps[1] AS stamp
    FROM fields
)
SELECT
    lane, partition_no, record_offset, reason, part_no, ids[1] AS node_id,
    CASE
        WHEN regexp_full_match(flag, 'true| *\+?0*1 *') THEN 1
        WHEN regexp_full_match(flag, 'false| *[+-]?0+ *') THEN 0
    END AS occupied,
    CASE
        WHEN regexp_full_match(stamp, '[1-9]\d{9}') THEN make_timestamp(stamp::BIGINT * 1000000)
        WHEN regexp_full_match(
            stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?'
        )
        THEN make_timestamp(epoch_us(try_cast(
            stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
        )))
    END AS event_time
FROM texts
WHERE len(ids) = 1 AND len(stamps) = 1 AND len(loads) = 1 AND len(flags) = 1
    AND node_id IS NOT NULL AND occupied IS NOT NULL AND event_time IS NOT NULL
