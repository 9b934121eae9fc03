-- Clean readings more than three population deviations from their type's mean speed.
WITH clean AS ({clean_readings}),
scored AS (
    SELECT vehicle_id, "timestamp", vehicle_type, speed_kmph,
           avg(speed_kmph) OVER (PARTITION BY vehicle_type) AS mean,
           stddev_pop(speed_kmph) OVER (PARTITION BY vehicle_type) AS std
    FROM clean
)
SELECT vehicle_id, "timestamp", vehicle_type, speed_kmph, (speed_kmph - mean) / std AS z_score
FROM scored
WHERE std > 0 AND abs((speed_kmph - mean) / std) > 3
