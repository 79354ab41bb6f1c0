WITH records AS (
    SELECT 'lane1_records' AS source_table, * FROM lane1_records
    UNION ALL BY NAME SELECT 'lane2_records' AS source_table, * FROM lane2_records
    UNION ALL BY NAME SELECT 'lane3_records' AS source_table, * FROM lane3_records
    UNION ALL BY NAME SELECT 'feed_records' AS source_table, * FROM feed_records
)
SELECT
    source_table, partition_no,
    record_offset + 1 AS first_missing,
    lead(record_offset) OVER by_offset - 1 AS last_missing,
    last_missing - record_offset AS missing_count,
    make_timestamp(epoch_us(broker_time)) AS time_before,
    make_timestamp(epoch_us(lead(broker_time) OVER by_offset)) AS time_after
FROM records
WINDOW by_offset AS (PARTITION BY source_table, partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
