-- Payloads stored at two or more messages, with the first copy and arrival span.
SELECT
    arg_min("partition", ("partition", "offset")) AS first_partition,
    arg_min("offset", ("partition", "offset")) AS first_offset,
    count(*) AS copies,
    min("timestamp") AS first_arrival,
    max("timestamp") AS last_arrival
FROM sensor_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
