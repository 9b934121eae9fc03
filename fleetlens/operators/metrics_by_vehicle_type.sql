-- Stored vehicle metrics whose vehicle type is exactly Car.
SELECT
    doc_id,
    json_extract_string(source, '$.vehicle_type') AS vehicle_type,
    CAST(json_extract(source, '$.avg_speed') AS DOUBLE) AS avg_speed,
    CAST(json_extract(source, '$.avg_trip_duration') AS DOUBLE) AS avg_trip_duration,
    CAST(json_extract(source, '$.total_trips') AS BIGINT) AS total_trips
FROM index_documents
WHERE index_name = 'metrics_index' AND json_extract_string(source, '$.vehicle_type') = 'Car'
