-- What the event-time feeds do with each of four deliveries, apart from the time that it takes.
WITH timed AS (
    SELECT
        lane, event_time,
        epoch_us(broker_time) - min(epoch_us(broker_time)) OVER (PARTITION BY lane) AS elapsed
    FROM lane_readings
    WHERE lane > 1
),
spanned AS (SELECT *, max(elapsed) OVER (PARTITION BY lane) AS span FROM timed),
delivered AS (
    SELECT
        lane, event_time,
        CASE
            WHEN 4 * elapsed <= span THEN 1
            WHEN 4 * elapsed <= 2 * span THEN 2
            WHEN 4 * elapsed <= 3 * span THEN 3
            ELSE 4
        END AS delivery
    FROM spanned
),
marks AS (
    SELECT
        lane, delivery, count(*) AS input_count, min(event_time) AS oldest,
        max(max(event_time)) OVER (PARTITION BY lane ORDER BY delivery) - INTERVAL 10 MILLISECONDS
            AS watermark
    FROM delivered
    GROUP BY lane, delivery
),
steps AS (
    SELECT *, lag(watermark) OVER (PARTITION BY lane ORDER BY delivery) AS previous FROM marks
)
SELECT
    s.lane, s.delivery, input_count, watermark,
    coalesce(oldest <= previous, false) AS dropped_late,
    count(DISTINCT event_time)
        FILTER (event_time <= watermark AND coalesce(event_time > previous, true))
        AS published_count,
    count(DISTINCT event_time) FILTER (event_time > watermark) AS open_count
FROM steps s JOIN delivered d ON d.lane = s.lane AND d.delivery <= s.delivery
GROUP BY ALL
