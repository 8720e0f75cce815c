WITH replies AS (
    SELECT 'sport' AS source, * FROM sport_responses
    UNION ALL SELECT 'catalogue', * FROM catalogue_responses
    UNION ALL SELECT 'book', * FROM book_responses
), documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS json
    FROM replies
)
SELECT source, response_id, fetched_at,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN json IS NULL THEN 'malformed'
            WHEN json_extract_string(json, '$.error') IS NOT NULL THEN 'error'
            ELSE 'no_result' END AS reason,
       json_extract_string(json, '$.error.code')::BIGINT AS error_code,
       json_extract_string(json, '$.error.message') AS error_message
FROM documents
WHERE json_extract_string(json, '$.result') IS NULL
