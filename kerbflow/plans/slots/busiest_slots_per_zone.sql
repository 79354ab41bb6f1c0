WITH slots AS (
    SELECT zone_id, node_id, count(*) AS arrivals
    FROM live_runs JOIN zone_members USING (node_id)
    WHERE occupied = 1 AND run_no > 1
    GROUP BY ALL
)
SELECT
    zone_id,
    (row_number() OVER (PARTITION BY zone_id ORDER BY arrivals DESC, node_id))::INTEGER
        AS slot_rank,
    node_id, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY zone_id) AS arrival_share
FROM slots
QUALIFY slot_rank <= 3
