-- The hours of the last seven dates that have a peak, as does the hour before them.
SELECT this.carpark_id, this.hour_start, this.peak AS actual_peak, earlier.peak AS previous_peak
FROM registered_peaks AS this
JOIN registered_peaks AS earlier
    ON earlier.carpark_id = this.carpark_id
    AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.hour_start::DATE >= (SELECT max(hour_start)::DATE - 6 FROM registered_peaks)
