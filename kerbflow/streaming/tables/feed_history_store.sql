SELECT
    carpark_id, report_time, report_time::DATE AS report_date, occupancy, broker_time AS received_at
FROM complete_reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY carpark_id, report_time
    ORDER BY broker_time DESC, partition_no DESC, record_offset DESC
)
