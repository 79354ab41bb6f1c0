WITH holds AS (
    SELECT
        node_id, occupied, broker_time AS held_from,
        least(
            lead(broker_time) OVER (PARTITION BY node_id ORDER BY arrival),
            broker_time + INTERVAL 5 MINUTES
        ) AS held_until
    FROM lane_readings
    WHERE lane = 1 AND is_valid
),
pieces AS (
    SELECT
        *,
        date_diff(
            'microsecond', greatest(held_from, hour_start),
            least(held_until, hour_start + INTERVAL 1 HOUR)
        ) AS held
    FROM (
        SELECT *, date_trunc('hour', held_from) + to_hours(unnest([0, 1])) AS hour_start
        FROM holds
    )
)
SELECT
    zone_id, hour_start, sum(held) / 1e6 AS known_seconds,
    sum(held * occupied) / 1e6 AS taken_seconds,
    sum(held * occupied) / sum(held) AS utilisation
FROM pieces JOIN zone_members USING (node_id)
WHERE held > 0
GROUP BY zone_id, hour_start
