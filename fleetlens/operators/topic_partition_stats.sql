-- Per topic partition: messages, offset range, offsets missing inside it,
-- arrival span and NULL payloads.
SELECT
    "partition",
    count(*) AS messages,
    min("offset") AS min_offset,
    max("offset") AS max_offset,
    max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
    min("timestamp") AS first_arrival,
    max("timestamp") AS last_arrival,
    count(*) FILTER (WHERE value IS NULL) AS null_values
FROM sensor_messages
GROUP BY "partition"
