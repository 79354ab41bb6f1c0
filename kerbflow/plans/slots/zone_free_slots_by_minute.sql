WITH grid AS (
    SELECT
        node_id, zone_id,
        unnest((SELECT list(DISTINCT processing_time) FROM lane_readings WHERE lane = 1))
            AS processing_time
    FROM zone_members
),
words AS (
    SELECT node_id, broker_time, arg_max(occupied, arrival) AS flag
    FROM lane_readings
    WHERE lane = 1 AND is_valid
    GROUP BY ALL
),
states AS (
    SELECT
        processing_time, zone_id,
        if(broker_time >= processing_time - INTERVAL 5 MINUTES, flag, NULL) AS state
    FROM grid ASOF LEFT JOIN words ON grid.node_id = words.node_id AND processing_time > broker_time
)
SELECT
    processing_time, zone_id, count(*) FILTER (state = 1) AS taken_slots,
    count(*) FILTER (state = 0) AS free_slots, count(*) FILTER (state IS NULL) AS unknown_slots
FROM states
GROUP BY ALL
