-- needs: back_points, final_results
-- The examples that the model of winning chances scores.
SELECT market_id, id, timestamp, price, (status = 'WINNER')::INTEGER AS won
FROM (
    SELECT * FROM back_points QUALIFY min(timestamp) OVER (PARTITION BY market_id) >= 1711065600000
)
JOIN final_results USING (market_id, id)
WHERE status IN ('WINNER', 'LOSER')
