WITH counted AS (
    SELECT
        *, count(*) FILTER (occupied = 0) OVER (PARTITION BY node_id ORDER BY arrival)
            AS frees_so_far
    FROM lane_readings
    WHERE lane = 1 AND is_valid
),
staying AS (
    SELECT *, min(broker_time) OVER (PARTITION BY node_id, frees_so_far) AS started_at
    FROM counted
    WHERE occupied = 1
)
SELECT node_id, started_at, broker_time AS alerted_at, gateway
FROM staying
WHERE broker_time >= started_at + INTERVAL 90 MINUTES
QUALIFY row_number() OVER (PARTITION BY node_id, frees_so_far ORDER BY arrival) = 1
