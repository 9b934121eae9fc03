-- Stored alert summaries whose severity is exactly High.
SELECT
    doc_id,
    json_extract_string(source, '$.type') AS type,
    json_extract_string(source, '$.severity') AS severity,
    CAST(json_extract(source, '$.alert_count') AS BIGINT) AS alert_count,
    CAST(json_extract(source, '$.descriptions') AS VARCHAR[]) AS descriptions
FROM index_documents
WHERE index_name = 'alerts_index' AND json_extract_string(source, '$.severity') = 'High'
