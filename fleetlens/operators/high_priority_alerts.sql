-- The ten newest High alerts by readable reading time.
WITH clean AS ({clean_readings}),
events AS (
    SELECT vehicle_id, "timestamp", {readable_timestamp} AS event_time,
        CASE WHEN json_type(a, '$.type') = 'VARCHAR' THEN json_extract_string(a, '$.type') END AS type,
        CASE WHEN json_type(a, '$.severity') = 'VARCHAR' THEN json_extract_string(a, '$.severity') END AS severity,
        CASE WHEN json_type(a, '$.description') = 'VARCHAR' THEN json_extract_string(a, '$.description') END AS description
    FROM clean, unnest(CAST(json_extract(doc, '$.alerts') AS JSON[])) AS e(a)
    WHERE json_type(doc, '$.alerts') = 'ARRAY'
)
SELECT
    CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, vehicle_id ASC NULLS FIRST, type ASC NULLS FIRST,
                            description ASC NULLS FIRST) AS INTEGER) AS rank,
    vehicle_id, "timestamp", event_time, type, severity, description
FROM events
WHERE severity = 'High'
ORDER BY rank
LIMIT 10
