-- The timed readings of the fast lanes, and how far each lay behind its lane's earlier batches.
SELECT
    lane, event_time, occupied,
    epoch_ms(max(event_time) OVER (
        PARTITION BY lane
        ORDER BY epoch_us(broker_time) // if(lane = 2, 12000000, 6000000)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch_ms(event_time) AS lag_ms
FROM lane_readings
WHERE lane > 1 AND event_time IS NOT NULL
