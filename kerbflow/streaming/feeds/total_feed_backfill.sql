-- What a total feed owes that was first started halfway through lane 1.
WITH minutes AS (
    SELECT
        processing_time AS total_time,
        bool_or(broker_time > cut) AS was_sent,
        sum(occupied) IS DISTINCT FROM sum(occupied) FILTER (broker_time > cut) AS differs
    FROM halved_readings
    WHERE lane = 1
    GROUP BY ALL
)
SELECT total_time, key, value, if(was_sent, 'correct', 'insert') AS action
FROM published_records JOIN minutes USING (total_time)
WHERE feed = 'total_1' AND (differs OR NOT was_sent)
