-- Stored road hours with mean speed at least 20 and at least one reading.
WITH docs AS (
    SELECT
        doc_id,
        json_extract_string(source, '$.hour') AS hour_text,
        json_extract_string(source, '$.district') AS district,
        json_extract_string(source, '$.city') AS city,
        CAST(json_extract(source, '$.vehicle_count') AS BIGINT) AS vehicle_count,
        CAST(json_extract(source, '$.avg_speed') AS DOUBLE) AS avg_speed
    FROM index_documents
    WHERE index_name = 'traffic_df'
)
SELECT doc_id, {readable_hour} AS hour, district, city, vehicle_count, avg_speed
FROM docs
WHERE avg_speed >= 20 AND vehicle_count >= 1
