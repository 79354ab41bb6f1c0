-- The readings, each with the instant halfway between its lane's first and last arrival.
SELECT
    *,
    make_timestamp(
        (min(epoch_us(broker_time)) OVER whole + max(epoch_us(broker_time)) OVER whole) // 2
    ) AS cut
FROM lane_readings
WINDOW whole AS (PARTITION BY lane)
