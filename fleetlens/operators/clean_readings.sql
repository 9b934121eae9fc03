-- Clean readings from the topic: decode the fields the aggregates use, keep
-- readings with speed and timestamp, one per (vehicle_id, timestamp) with the
-- lowest (partition, offset). `doc` keeps the whole object for later fields.
SELECT *
FROM (
    SELECT
        "partition",
        "offset",
        CASE WHEN json_type(doc, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(doc, '$.vehicle_id') END AS vehicle_id,
        CASE WHEN json_type(doc, '$.speed_kmph') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(CAST(json_extract(doc, '$.speed_kmph') AS DOUBLE) AS FLOAT) END AS speed_kmph,
        CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS "timestamp",
        CASE WHEN json_type(doc, '$.vehicle_type') = 'VARCHAR' THEN json_extract_string(doc, '$.vehicle_type') END AS vehicle_type,
        CASE WHEN json_type(doc, '$.road') = 'OBJECT' AND json_type(doc, '$.road.district') = 'VARCHAR'
             THEN json_extract_string(doc, '$.road.district') END AS district,
        CASE WHEN json_type(doc, '$.road') = 'OBJECT' AND json_type(doc, '$.road.city') = 'VARCHAR'
             THEN json_extract_string(doc, '$.road.city') END AS city,
        CASE WHEN json_type(doc, '$.estimated_time_of_arrival') = 'OBJECT'
                  AND json_type(doc, '$.estimated_time_of_arrival.eta') = 'VARCHAR'
             THEN json_extract_string(doc, '$.estimated_time_of_arrival.eta') END AS eta,
        doc
    FROM (
        SELECT "partition", "offset",
               CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
        FROM (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM sensor_messages)
    )
)
WHERE speed_kmph IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY "partition", "offset") = 1
