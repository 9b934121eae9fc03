-- Per UTC hour, district and city: reading count, mean speed, key-derived id.
WITH clean AS ({clean_readings}),
hours AS (
    SELECT to_timestamp(floor(epoch({readable_timestamp}) / 3600) * 3600) AS hour, district, city, speed_kmph
    FROM clean
)
SELECT
    hour,
    district,
    city,
    count(*) AS vehicle_count,
    CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed,
    CAST('0x' || substr(md5(
        coalesce(strftime(timezone('UTC', hour), '%Y-%m-%d %H:%M:%S'), chr(30)) || chr(31)
        || coalesce(district, chr(30)) || chr(31) || coalesce(city, chr(30))
    ), 1, 15) AS BIGINT) AS id
FROM hours
GROUP BY hour, district, city
