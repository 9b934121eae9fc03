-- Clean readings breaking a range rule (key and the three ruled fields).
WITH clean AS ({clean_readings}),
ruled AS (
    SELECT vehicle_id, "timestamp", speed_kmph,
           CASE WHEN json_type(doc, '$.fuel_level_percentage') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(doc, '$.fuel_level_percentage') AS INTEGER) END AS fuel,
           CASE WHEN json_type(doc, '$.passenger_count') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(doc, '$.passenger_count') AS INTEGER) END AS passengers
    FROM clean
)
SELECT vehicle_id, "timestamp", speed_kmph, fuel AS fuel_level_percentage, passengers AS passenger_count
FROM ruled
WHERE speed_kmph < 0 OR fuel < 0 OR fuel > 100 OR passengers < 0
