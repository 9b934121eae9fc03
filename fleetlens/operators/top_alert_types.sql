-- The five stored alert summaries with the most alerts, ties by type,
-- severity (NULLs first) and document id.
WITH docs AS (
    SELECT
        doc_id,
        json_extract_string(source, '$.type') AS type,
        json_extract_string(source, '$.severity') AS severity,
        CAST(json_extract(source, '$.alert_count') AS BIGINT) AS alert_count
    FROM index_documents
    WHERE index_name = 'alerts_index'
)
SELECT
    CAST(row_number() OVER (ORDER BY alert_count DESC NULLS LAST, type ASC NULLS FIRST, severity ASC NULLS FIRST, doc_id) AS INTEGER) AS rank,
    doc_id, type, severity, alert_count
FROM docs
ORDER BY rank
LIMIT 5
