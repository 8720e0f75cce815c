-- needs: market_runner_lists, market_runners
WITH pieces AS (
    SELECT mkt_id,
           (generate_subscripts(string_split(runners_ids, '-'), 1) - 1)::INTEGER AS position,
           trim(unnest(string_split(runners_names, '-verse-')), ' ') AS runner_name,
           trim(unnest(string_split(runners_ids, '-')), ' ') AS selection_id
    FROM market_runner_lists
)
SELECT p.*, r.as_of IS NULL AS mispaired
FROM pieces p LEFT JOIN market_runners r USING (mkt_id, runner_name, selection_id)
WHERE p.runner_name IS NOT NULL AND p.selection_id IS NOT NULL
