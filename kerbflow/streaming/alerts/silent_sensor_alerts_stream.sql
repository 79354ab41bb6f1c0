WITH pauses AS (
    SELECT
        node_id,
        broker_time AS last_heard,
        lead(broker_time) OVER (PARTITION BY node_id ORDER BY broker_time) AS heard_again,
        max(broker_time) OVER () AS newest
    FROM lane_readings
    WHERE lane = 1
)
SELECT
    node_id, last_heard, heard_again,
    date_diff('microsecond', last_heard, coalesce(heard_again, newest)) / 1e6 AS silent_seconds
FROM pauses SEMI JOIN zone_members USING (node_id)
WHERE silent_seconds > 300
