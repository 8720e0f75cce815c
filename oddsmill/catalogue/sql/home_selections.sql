-- needs: newest_entries
SELECT market_id, runners[1].selectionId AS selection_id, runners[1].runnerName AS runner_name,
       len(runners)::INTEGER AS runner_count
FROM newest_entries
WHERE len(runners) > 0
