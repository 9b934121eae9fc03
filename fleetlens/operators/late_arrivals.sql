-- Messages that arrived more than an hour after their readable reading time.
WITH decoded AS (
    SELECT "partition", "offset", "timestamp" AS arrival,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
    FROM (SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS txt FROM sensor_messages)
),
timed AS (
    SELECT "partition", "offset", arrival,
           CASE WHEN json_type(doc, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(doc, '$.vehicle_id') END AS vehicle_id,
           CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS "timestamp"
    FROM decoded
),
lagged AS (
    SELECT "partition", "offset", vehicle_id, {readable_timestamp} AS reading_time, arrival FROM timed
)
SELECT "partition", "offset", vehicle_id, reading_time, arrival,
       CAST(floor((epoch_us(arrival) - epoch_us(reading_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM lagged
WHERE reading_time IS NOT NULL AND epoch_us(arrival) - epoch_us(reading_time) > CAST(3600 AS BIGINT) * 1000000
