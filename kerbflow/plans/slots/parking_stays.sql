SELECT
    node_id, row_number() OVER (PARTITION BY node_id ORDER BY run_no) AS stay_no,
    first_at AS started_at, next_at AS ended_at,
    date_diff('microsecond', first_at, next_at) / 1e6 AS stay_seconds,
    reading_count, run_no > 1 AS start_seen
FROM live_runs
WHERE occupied = 1
