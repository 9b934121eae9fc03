-- The ten vehicles with the most Speeding alerts.
WITH clean AS ({clean_readings}),
events AS (
    SELECT vehicle_id,
           CASE WHEN json_type(a, '$.type') = 'VARCHAR' THEN json_extract_string(a, '$.type') END AS type
    FROM clean, unnest(CAST(json_extract(doc, '$.alerts') AS JSON[])) AS e(a)
    WHERE json_type(doc, '$.alerts') = 'ARRAY'
),
counts AS (
    SELECT vehicle_id, count(*) AS speeding_alerts
    FROM events
    WHERE type = 'Speeding' AND vehicle_id IS NOT NULL
    GROUP BY vehicle_id
)
SELECT CAST(row_number() OVER (ORDER BY speeding_alerts DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, speeding_alerts
FROM counts
ORDER BY rank
LIMIT 10
