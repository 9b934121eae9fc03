-- Readings and mean speed per weather condition and vehicle type.
WITH clean AS ({clean_readings})
SELECT
    CASE WHEN json_type(doc, '$.weather_condition') = 'OBJECT' AND json_type(doc, '$.weather_condition.condition') = 'VARCHAR'
         THEN json_extract_string(doc, '$.weather_condition.condition') END AS condition,
    vehicle_type,
    count(*) AS readings,
    CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed
FROM clean
GROUP BY 1, 2
