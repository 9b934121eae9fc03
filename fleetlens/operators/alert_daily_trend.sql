-- Alerts per UTC reading date, type and severity.
WITH clean AS ({clean_readings}),
events AS (
    SELECT
        {readable_timestamp} AS t,
        CASE WHEN json_type(a, '$.type') = 'VARCHAR' THEN json_extract_string(a, '$.type') END AS type,
        CASE WHEN json_type(a, '$.severity') = 'VARCHAR' THEN json_extract_string(a, '$.severity') END AS severity
    FROM clean, unnest(CAST(json_extract(doc, '$.alerts') AS JSON[])) AS e(a)
    WHERE json_type(doc, '$.alerts') = 'ARRAY'
)
SELECT CAST(timezone('UTC', t) AS DATE) AS reading_date, type, severity, count(*) AS alerts
FROM events
GROUP BY 1, 2, 3
