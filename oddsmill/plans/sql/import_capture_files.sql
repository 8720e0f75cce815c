WITH files AS (
    SELECT *, split_part(path, '/', 1) AS folder,
           regexp_split_to_array(content, '\r\n|\n|\r') AS lines
    FROM capture_files
    WHERE (path LIKE 'Streams/%' OR path LIKE 'MatchInfos/%') AND path LIKE '%.json'
), lines AS (
    SELECT folder, file_id, modified_at, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS body
    FROM files
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_id, line_no) AS position,
       file_id, line_no, modified_at,
       CASE WHEN NOT (json_valid(body) AND regexp_matches(body, '^\s*\{')) THEN 'malformed'
            WHEN folder = 'MatchInfos' THEN 'reply'
            WHEN (body ->> 'mc') IS NOT NULL THEN 'message'
            ELSE 'control' END AS kind,
       body
FROM lines
WHERE regexp_matches(body, '[^ \t]')
