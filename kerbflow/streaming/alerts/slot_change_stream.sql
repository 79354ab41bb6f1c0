WITH confirmations AS (
    SELECT
        node_id, occupied, arrival, lag(broker_time) OVER sensor AS changed_at,
        broker_time AS confirmed_at
    FROM lane_readings
    WHERE lane = 1 AND is_valid
    WINDOW sensor AS (PARTITION BY node_id ORDER BY arrival)
    QUALIFY occupied = lag(occupied) OVER sensor
),
changes AS (
    SELECT * FROM confirmations
    QUALIFY occupied <> lag(occupied) OVER (PARTITION BY node_id ORDER BY arrival)
)
SELECT
    node_id, row_number() OVER (PARTITION BY node_id ORDER BY arrival) AS change_no,
    if(occupied = 1, 'arrival', 'departure') AS kind, changed_at, confirmed_at
FROM changes
