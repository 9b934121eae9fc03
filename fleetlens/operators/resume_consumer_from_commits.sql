-- Messages at or above the latest commit of group vehicle_consumer in their partition.
WITH latest AS (
    SELECT "partition", committed_offset
    FROM consumer_commits
    WHERE topic = 'sensor_data' AND group_id = 'vehicle_consumer'
    QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1
)
SELECT m."partition", m."offset", m.value
FROM sensor_messages m
LEFT JOIN latest l ON l."partition" = m."partition"
WHERE l.committed_offset IS NULL OR m."offset" >= l.committed_offset
