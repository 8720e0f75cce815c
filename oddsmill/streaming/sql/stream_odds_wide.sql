-- needs: runner_changes, market_runners
WITH first_lines AS (
    SELECT * FROM runner_changes
    QUALIFY line_id = min(line_id) OVER (PARTITION BY market_id, image, timestamp, id)
), ticks AS (
    SELECT market_id, image, timestamp, id,
           max(batb)[1][2] AS batb_odds, max(batb)[1][3] AS batb_amount,
           max(batl)[1][2] AS batl_odds, max(batl)[1][3] AS batl_amount
    FROM first_lines
    GROUP BY market_id, image, timestamp, id
)
SELECT make_timestamp(as_of * 1000000) + INTERVAL 16 HOUR AS as_of_time,
       make_timestamp(opendate * 1000000) + INTERVAL 8 HOUR AS match_start_time,
       make_timestamp(timestamp * 1000) + INTERVAL 8 HOUR AS change_time,
       r.*, t.*
FROM market_runners r JOIN ticks t ON r.mkt_id = t.market_id AND r.selection_id = t.id
