-- needs: runner_changes
SELECT market_id, image, timestamp, id,
       max(batb)[1][2] AS batb_odds, max(batb)[1][3] AS batb_amount,
       max(batl)[1][2] AS batl_odds, max(batl)[1][3] AS batl_amount
FROM runner_changes
GROUP BY market_id, image, timestamp, id
