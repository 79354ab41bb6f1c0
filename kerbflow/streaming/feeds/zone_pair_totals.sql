-- What the batches of a capped catch-up must add up to, whatever the cap.
SELECT zone_id, count(*) AS pair_count, sum(occupied)::BIGINT AS occupancy_sum
FROM readings_with_zone
GROUP BY ALL
