-- needs: runner_changes
SELECT line_id, market_pos, runner_pos, side, market_id, id,
       ladder[1][1] AS level, ladder[1][2] AS odds, ladder[1][3] AS amount,
       (len(ladder) - 1)::INTEGER AS dropped
FROM (
    SELECT *, 'back' AS side, batb AS ladder FROM runner_changes
    UNION ALL
    SELECT *, 'lay', batl FROM runner_changes
)
WHERE len(ladder) > 0
