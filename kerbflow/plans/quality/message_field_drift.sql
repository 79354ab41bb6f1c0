WITH objects AS (
    SELECT broker_time, gateway, '' AS parent, message::JSON AS body
    FROM lane_readings
    WHERE lane = 1
    UNION ALL
    SELECT broker_time, gateway, 'payload', json_extract(message, '$.payload')
    FROM lane_readings
    WHERE lane = 1
),
fields AS (
    SELECT
        broker_time, gateway, parent,
        unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM objects
    WHERE json_type(body) = 'OBJECT'
)
SELECT
    date_trunc('hour', broker_time) AS hour_start, parent, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS message_count,
    count(DISTINCT gateway) AS gateway_count,
    if(parent = '', field_name IN ('timestamp', 'nodeID', 'payload'), field_name = 'occupied')
        AS declared
FROM fields
GROUP BY ALL
