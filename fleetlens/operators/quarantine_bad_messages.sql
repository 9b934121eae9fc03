-- Messages whose payload is not one JSON object, with the first reason.
SELECT "partition", "offset", reason, value
FROM (
    SELECT
        "partition",
        "offset",
        value,
        CASE
            WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN TRY(decode(value)) IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(decode(value)) THEN 'not_json'
            WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object'
        END AS reason
    FROM sensor_messages
)
WHERE reason IS NOT NULL
