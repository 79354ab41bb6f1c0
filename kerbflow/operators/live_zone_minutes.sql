-- Per zone and clock minute of lane 1: the members that report, and those that last said "taken".
WITH last_words AS (
    SELECT
        node_id, date_trunc('minute', broker_time) AS minute_start,
        arg_max(occupied, arrival) AS flag
    FROM lane_readings
    WHERE lane = 1 AND is_valid
    GROUP BY ALL
)
SELECT zone_id, minute_start, count(*) AS reporting, sum(flag)::BIGINT AS taken
FROM last_words JOIN zone_members USING (node_id)
GROUP BY ALL
