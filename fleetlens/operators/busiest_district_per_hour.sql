-- For each hour, every district and city with that hour's largest reading count.
WITH hourly AS ({hourly_traffic})
SELECT hour, district, city, vehicle_count, avg_speed
FROM hourly
WHERE hour IS NOT NULL
QUALIFY rank() OVER (PARTITION BY hour ORDER BY vehicle_count DESC) = 1
