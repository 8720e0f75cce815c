-- needs: lowered_documents
WITH split AS (
    SELECT doc_id, string_split(coalesce(documents.text, ''), chr(10)) AS lines,
           string_split(lowered_documents.text, chr(10)) AS lowered
    FROM documents JOIN lowered_documents USING (doc_id)
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
