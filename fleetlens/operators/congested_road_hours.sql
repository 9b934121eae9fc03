-- Hourly traffic rows with mean speed at or below 20 and at least one reading.
WITH hourly AS ({hourly_traffic})
SELECT hour, district, city, vehicle_count, avg_speed
FROM hourly
WHERE avg_speed <= 20 AND vehicle_count >= 1
