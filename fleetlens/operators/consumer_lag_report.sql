-- Per consumer group and topic partition: latest commit, end offset,
-- messages at or above the commit, and offset lag.
WITH parts AS (
    SELECT "partition", max("offset") + 1 AS end_offset FROM sensor_messages GROUP BY "partition"
),
groups AS (
    SELECT DISTINCT group_id FROM consumer_commits WHERE topic = 'sensor_data'
),
latest AS (
    SELECT group_id, "partition", committed_offset
    FROM consumer_commits
    WHERE topic = 'sensor_data'
    QUALIFY row_number() OVER (PARTITION BY group_id, "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1
)
SELECT
    g.group_id,
    p."partition",
    l.committed_offset,
    p.end_offset,
    (SELECT count(*) FROM sensor_messages m
     WHERE m."partition" = p."partition" AND (l.committed_offset IS NULL OR m."offset" >= l.committed_offset)) AS pending,
    p.end_offset - l.committed_offset AS lag_offsets
FROM groups g
CROSS JOIN parts p
LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = p."partition"
