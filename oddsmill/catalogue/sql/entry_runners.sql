-- needs: catalogue_entries
SELECT age, competition_name, opendate, eventtype_name, market_id AS mkt_id,
       trim(runner.runnerName, ' ') AS runner_name, runner.selectionId AS selection_id,
       total_matched
FROM (
    SELECT *, unnest(runners) AS runner, generate_subscripts(runners, 1) AS place
    FROM catalogue_entries
)
WHERE runner.selectionId IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY market_id, age, runner.selectionId)
