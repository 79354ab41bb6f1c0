-- The maximal runs of equal valid readings of each sensor in lane 1.
WITH marked AS (
    SELECT
        node_id, occupied, broker_time, arrival,
        occupied IS DISTINCT FROM lag(occupied) OVER (PARTITION BY node_id ORDER BY arrival)
            AS opens
    FROM lane_readings
    WHERE lane = 1 AND is_valid
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY node_id ORDER BY arrival) AS run_no
    FROM marked
)
SELECT
    node_id, run_no, occupied,
    min(broker_time) AS first_at,
    max(broker_time) AS last_at,
    count(*) AS reading_count,
    lead(min(broker_time)) OVER (PARTITION BY node_id ORDER BY run_no) AS next_at
FROM numbered
GROUP BY node_id, run_no, occupied
