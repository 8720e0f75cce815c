-- needs: runner_changes
SELECT line_id, market_id, image, timestamp, id,
       batb[1][2] AS batb_odds, batb[1][3] AS batb_amount,
       batl[1][2] AS batl_odds, batl[1][3] AS batl_amount
FROM runner_changes
