WITH centred AS (
    SELECT
        *, (carpark_id, hour(hour_start), isodow(hour_start) <= 5) AS peers,
        median(peak::DOUBLE) OVER (PARTITION BY peers) AS usual
    FROM registered_peaks
)
SELECT
    carpark_id, hour_start, peak, usual,
    median(abs(peak - usual)) OVER (PARTITION BY peers) AS spread,
    if(peak > usual, 'high', 'low') AS direction
FROM centred
QUALIFY count(*) OVER (PARTITION BY peers) >= 5
    AND abs(peak - usual) > 5 * spread
    AND abs(peak - usual) > capacity / 4
