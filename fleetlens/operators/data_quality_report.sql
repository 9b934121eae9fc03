-- Per UTC arrival date: messages and their defects.
WITH decoded AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
    FROM (SELECT "timestamp", TRY(decode(value)) AS txt FROM sensor_messages)
),
fields AS (
    SELECT arrival_date, doc,
           CASE WHEN json_type(doc, '$.speed_kmph') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 1 END AS speed,
           CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS "timestamp"
    FROM decoded
)
SELECT
    arrival_date,
    count(*) AS messages,
    count(*) FILTER (WHERE doc IS NULL) AS not_object,
    count(*) FILTER (WHERE doc IS NOT NULL AND speed IS NULL) AS null_speed,
    count(*) FILTER (WHERE doc IS NOT NULL AND "timestamp" IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE doc IS NOT NULL AND "timestamp" IS NOT NULL AND {readable_timestamp} IS NULL) AS bad_time_text
FROM fields
GROUP BY arrival_date
