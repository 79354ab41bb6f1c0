-- The complete reports of the totals feed, repeats included.
WITH messages AS (
    SELECT
        partition_no, record_offset,
        make_timestamp(epoch_us(broker_time)) AS broker_time,
        try(decode(record_value)) AS body,
        CASE WHEN json_valid(body) THEN body END AS message
    FROM feed_records
),
fields AS (
    SELECT
        *,
        json_extract(message, '$.carparkID')::VARCHAR AS id_text,
        json_extract(message, '$.slotOccupancy')::VARCHAR AS total_text,
        [
            make_timestamp(epoch_us(try_cast(
                stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
            )))
            FOR stamp IN json_extract_string(message, ['$."event-time"', '$."processing-time"'])
            IF regexp_full_match(
                stamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?'
            )
        ] AS stamps
    FROM messages
),
reports AS (
    SELECT
        partition_no, record_offset, broker_time,
        CASE WHEN regexp_full_match(id_text, '-?\d+') THEN try_cast(id_text AS BIGINT) END
            AS carpark_id,
        coalesce(stamps[1], stamps[2]) AS report_time,
        CASE WHEN regexp_full_match(total_text, '-?\d+') THEN try_cast(total_text AS INTEGER) END
            AS occupancy
    FROM fields
)
SELECT * FROM reports WHERE carpark_id IS NOT NULL AND report_time IS NOT NULL AND occupancy >= 0
