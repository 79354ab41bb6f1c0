-- The hourly peaks of the car parks that have slots, with their entry in the register.
SELECT *, 10::BIGINT * peak >= 9::BIGINT * capacity AS is_full
FROM hourly_peaks JOIN carparks USING (carpark_id)
WHERE capacity > 0
