-- One entry for each line of the zone file that isn't blank.
WITH fields AS (
    SELECT
        regexp_replace(split_part(csv_line, ',', 1), '^"(.*)"$', '\1') AS node_text,
        regexp_replace(split_part(csv_line, ',', 2), '^"(.*)"$', '\1') AS zone_text
    FROM zone_map_lines
    WHERE trim(csv_line, ' ') <> ''
)
SELECT
    nullif(node_text, '') AS node_id,
    CASE WHEN regexp_full_match(zone_text, '[+-]?\d+') THEN try_cast(zone_text AS INTEGER) END
        AS zone_id
FROM fields
