-- needs: load_message_logs, runner_changes
SELECT log_name, market_id, if(log_name = 'image', initial_clk, clk) AS image, timestamp, id,
       max(batb)[1][2] AS batb_odds, max(batb)[1][3] AS batb_amount,
       max(batl)[1][2] AS batl_odds, max(batl)[1][3] AS batl_amount
FROM load_message_logs JOIN runner_changes USING (line_id)
GROUP BY 1, 2, 3, 4, 5
