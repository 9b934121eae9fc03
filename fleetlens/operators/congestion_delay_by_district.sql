-- Readings, mean reported delay and mean speed per district, city and congestion level.
WITH clean AS ({clean_readings}),
traffic AS (
    SELECT district, city, speed_kmph,
           CASE WHEN json_type(doc, '$.traffic_status') = 'OBJECT' AND json_type(doc, '$.traffic_status.congestion_level') = 'VARCHAR'
                THEN json_extract_string(doc, '$.traffic_status.congestion_level') END AS congestion_level,
           CASE WHEN json_type(doc, '$.traffic_status') = 'OBJECT' AND json_type(doc, '$.traffic_status.estimated_delay_minutes') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(doc, '$.traffic_status.estimated_delay_minutes') AS INTEGER) END AS delay
    FROM clean
)
SELECT district, city, congestion_level, count(*) AS readings,
       CAST(round(CAST(CAST(avg(delay) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_delay_minutes,
       CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed
FROM traffic
GROUP BY 1, 2, 3
