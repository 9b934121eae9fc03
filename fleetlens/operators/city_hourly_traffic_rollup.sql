-- Readings and mean speed per (hour, city), per hour and overall.
WITH clean AS ({clean_readings}),
hours AS (
    SELECT to_timestamp(floor(epoch({readable_timestamp}) / 3600) * 3600) AS hour, city, speed_kmph FROM clean
)
SELECT
    CASE grouping(hour, city) WHEN 0 THEN 'city' WHEN 1 THEN 'hour' ELSE 'all' END AS level,
    hour, city, count(*) AS readings,
    CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed
FROM hours
GROUP BY ROLLUP (hour, city)
