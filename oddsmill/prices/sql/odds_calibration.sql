-- needs: back_points, final_results
WITH openings AS (
    SELECT market_id, id, (status = 'WINNER')::INTEGER AS won, arg_min(price, timestamp) AS price
    FROM back_points JOIN final_results USING (market_id, id)
    WHERE status IN ('WINNER', 'LOSER')
    GROUP BY ALL
)
SELECT floor(10 / price)::INTEGER AS band, count(*) AS runners, sum(won)::BIGINT AS winners,
       avg(1 / price) AS implied, avg(won) AS win_rate, avg(pow(1 / price - won, 2)) AS brier
FROM openings
GROUP BY band
