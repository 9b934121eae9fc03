-- Per vehicle and UTC day: readings, mean and top speed, alerts carried.
WITH clean AS ({clean_readings}),
timed AS (
    SELECT vehicle_id, speed_kmph, {readable_timestamp} AS t,
           CASE WHEN json_type(doc, '$.alerts') = 'ARRAY' THEN json_array_length(doc, '$.alerts') ELSE 0 END AS n_alerts
    FROM clean
)
SELECT
    vehicle_id,
    CAST(timezone('UTC', t) AS DATE) AS reading_date,
    count(*) AS readings,
    CAST(round(CAST(CAST(avg(speed_kmph) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_speed,
    max(speed_kmph) AS max_speed,
    CAST(sum(n_alerts) AS BIGINT) AS alerts
FROM timed
WHERE vehicle_id IS NOT NULL AND t IS NOT NULL
GROUP BY 1, 2
