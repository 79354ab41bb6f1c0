WITH slots AS (
    SELECT
        zone_id,
        (SELECT max(broker_time) FROM slot_status_upsert) AS as_of,
        broker_time, occupied
    FROM zone_members LEFT JOIN slot_status_upsert USING (node_id)
),
states AS (
    SELECT zone_id, as_of, if(broker_time >= as_of - INTERVAL 5 MINUTES, occupied, NULL) AS state
    FROM slots
    WHERE as_of IS NOT NULL
)
SELECT
    zone_id, as_of,
    count(*) FILTER (state = 0) AS free_slots,
    count(*) FILTER (state = 1) AS taken_slots,
    count(*) FILTER (state IS NULL) AS unknown_slots
FROM states
GROUP BY ALL
