-- Per alert type and severity: alerts counted, non-NULL descriptions sorted
-- by code point with repeats, key-derived id.
WITH clean AS ({clean_readings}),
events AS (
    SELECT
        CASE WHEN json_type(a, '$.type') = 'VARCHAR' THEN json_extract_string(a, '$.type') END AS type,
        CASE WHEN json_type(a, '$.severity') = 'VARCHAR' THEN json_extract_string(a, '$.severity') END AS severity,
        CASE WHEN json_type(a, '$.description') = 'VARCHAR' THEN json_extract_string(a, '$.description') END AS description
    FROM clean, unnest(CAST(json_extract(doc, '$.alerts') AS JSON[])) AS e(a)
    WHERE json_type(doc, '$.alerts') = 'ARRAY'
)
SELECT
    type,
    severity,
    count(*) AS alert_count,
    coalesce(list(description ORDER BY description) FILTER (WHERE description IS NOT NULL), []::VARCHAR[]) AS descriptions,
    CAST('0x' || substr(md5(coalesce(type, chr(30)) || chr(31) || coalesce(severity, chr(30))), 1, 15) AS BIGINT) AS id
FROM events
GROUP BY type, severity
