WITH effective AS (
    SELECT * FROM sensor_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY node_id, edited_at)
),
pieces AS (
    SELECT
        node_id, zone_id, edited_at AS begins,
        lead(edited_at) OVER (PARTITION BY node_id ORDER BY edited_at) AS ends
    FROM effective
    UNION ALL
    SELECT node_id, zone_members.zone_id, NULL, min(edited_at)
    FROM zone_members LEFT JOIN effective USING (node_id)
    GROUP BY node_id, zone_members.zone_id
),
marked AS (
    SELECT
        *, begins <> lag(ends) OVER (PARTITION BY node_id, zone_id ORDER BY begins NULLS FIRST)
            AS returns
    FROM pieces
    WHERE zone_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (returns)
            OVER (PARTITION BY node_id, zone_id ORDER BY begins NULLS FIRST) AS span_no
    FROM marked
)
SELECT
    node_id, zone_id,
    first(begins ORDER BY begins NULLS FIRST) AS valid_from,
    last(ends ORDER BY begins NULLS FIRST) AS valid_to
FROM numbered
GROUP BY node_id, zone_id, span_no
