-- needs: back_points
SELECT market_id, id, timestamp // 60000 * 60000 AS bar_start,
       arg_min(price, timestamp) AS open_odds, max(price) AS high_odds, min(price) AS low_odds,
       arg_max(price, timestamp) AS close_odds, count(*) AS points
FROM back_points
GROUP BY ALL
