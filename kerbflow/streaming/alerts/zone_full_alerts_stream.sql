WITH signs AS (
    SELECT
        *,
        coalesce(last_value(
            CASE
                WHEN 10 * taken >= 9 * reporting THEN true
                WHEN 10 * taken <= 7 * reporting THEN false
            END IGNORE NULLS
        ) OVER (PARTITION BY zone_id ORDER BY minute_start), false) AS sign_on
    FROM live_zone_minutes
)
SELECT zone_id, minute_start, sign_on, reporting, taken
FROM signs
QUALIFY sign_on <> lag(sign_on, 1, false) OVER (PARTITION BY zone_id ORDER BY minute_start)
