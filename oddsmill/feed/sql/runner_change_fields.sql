-- needs: feed_messages, runner_changes
WITH runners AS (
    SELECT c.*, json_extract(m.json, format('$.mc[{}].rc[{}]', market_pos, runner_pos)) AS runner
    FROM runner_changes c JOIN feed_messages m USING (line_id)
), fields AS (
    SELECT *, unnest(json_keys(runner)) AS bet_type, unnest(json_extract(runner, '$.*')) AS field
    FROM runners
)
SELECT line_id, market_pos, runner_pos, bet_type, market_id, image, timestamp,
       CASE WHEN bet_type = 'id' THEN id ELSE field::VARCHAR END AS value,
       CASE WHEN bet_type <> 'id' AND json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN field::DOUBLE END AS number,
       CASE WHEN json_type(field) = 'ARRAY' THEN json_array_length(field)::INTEGER END AS entries
FROM fields
WHERE json_type(field) <> 'NULL'
