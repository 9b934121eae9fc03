-- Clean readings moving while the engine is reported off.
WITH clean AS ({clean_readings}),
engine AS (
    SELECT vehicle_id, "timestamp", speed_kmph,
           CASE WHEN json_type(doc, '$.engine_status') = 'OBJECT' AND json_type(doc, '$.engine_status.is_running') = 'BOOLEAN'
                THEN CAST(json_extract(doc, '$.engine_status.is_running') AS BOOLEAN) END AS is_running,
           CASE WHEN json_type(doc, '$.engine_status') = 'OBJECT' AND json_type(doc, '$.engine_status.rpm') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(doc, '$.engine_status.rpm') AS INTEGER) END AS rpm
    FROM clean
)
SELECT vehicle_id, "timestamp", speed_kmph, rpm
FROM engine
WHERE is_running = false AND speed_kmph > 0
