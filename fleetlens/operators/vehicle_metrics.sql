-- Per vehicle type: mean speed (2 places), mean seconds from reading time to
-- ETA over readable pairs (0 places), reading count, key-derived id.
WITH clean AS ({clean_readings}),
timed AS (
    SELECT vehicle_type, speed_kmph,
           floor(epoch({readable_eta})) - floor(epoch({readable_timestamp})) AS duration
    FROM clean
)
SELECT
    vehicle_type,
    CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed,
    CAST(round(CAST(CAST(avg(duration) AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS avg_trip_duration,
    count(*) AS total_trips,
    CAST('0x' || substr(md5(coalesce(vehicle_type, chr(30))), 1, 15) AS BIGINT) AS id
FROM timed
GROUP BY vehicle_type
