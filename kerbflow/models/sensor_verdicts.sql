-- Each sensor heard in lane 1, with its last verdict and what that verdict is used for.
WITH heard AS (SELECT DISTINCT node_id FROM lane_readings WHERE lane = 1 AND node_id IS NOT NULL),
deciding AS (
    SELECT node_id, faulty, if(check_id % 3 = 0, 'test', 'train') AS data_split
    FROM sensor_checks
    WHERE faulty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY checked_at DESC, check_id DESC) = 1
)
SELECT node_id, coalesce(data_split, 'unchecked') AS data_split, faulty
FROM heard LEFT JOIN deciding USING (node_id)
