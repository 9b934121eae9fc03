-- Clean readings whose timestamp text is not a readable ISO-8601 date-time.
WITH clean AS ({clean_readings})
SELECT vehicle_id, "timestamp", vehicle_type
FROM clean
WHERE {readable_timestamp} IS NULL
