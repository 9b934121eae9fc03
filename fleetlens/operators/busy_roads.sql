-- Stored road hours between 2024-03-04 00:00 and 2024-03-10 23:00 UTC
-- (inclusive), most readings first, the first ten.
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
),
timed AS (
    SELECT *, {readable_hour} AS hour FROM docs
)
SELECT
    CAST(row_number() OVER (ORDER BY vehicle_count DESC NULLS LAST, hour ASC NULLS FIRST, district ASC NULLS FIRST,
                            city ASC NULLS FIRST, doc_id) AS INTEGER) AS rank,
    doc_id, hour, district, city, vehicle_count, avg_speed
FROM timed
WHERE hour BETWEEN TIMESTAMPTZ '2024-03-04 00:00:00+00' AND TIMESTAMPTZ '2024-03-10 23:00:00+00'
ORDER BY rank
LIMIT 10
