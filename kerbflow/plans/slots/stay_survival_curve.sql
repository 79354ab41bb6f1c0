WITH lengths AS (
    SELECT
        zone_id, coalesce(next_at, last_at) - first_at AS duration,
        count(*) AS stays, count(next_at) AS ended
    FROM live_runs JOIN zone_members USING (node_id)
    WHERE occupied = 1 AND run_no > 1
    GROUP BY ALL
),
risks AS (
    SELECT *, sum(stays) OVER (PARTITION BY zone_id ORDER BY duration DESC) AS at_risk FROM lengths
)
SELECT
    zone_id, after_minutes,
    sum(stays)::BIGINT AS stay_count,
    sum(if(duration > to_minutes(after_minutes), stays, 0))::BIGINT AS longer_count,
    product(if(duration > to_minutes(after_minutes), 1, 1 - ended / at_risk)) AS still_parked
FROM (SELECT *, unnest([15, 30, 60, 120]) AS after_minutes FROM risks)
GROUP BY zone_id, after_minutes
