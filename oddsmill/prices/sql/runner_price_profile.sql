-- needs: back_points
WITH steps AS (
    SELECT *, lead(timestamp) OVER path - timestamp AS held_ms,
           ln(price / lag(price) OVER path) AS move, 1 - price / max(price) OVER path AS fall
    FROM back_points
    WINDOW path AS (PARTITION BY market_id, id ORDER BY timestamp)
)
SELECT market_id, id, count(*) AS points,
       arg_min(price, timestamp) AS open_odds, arg_max(price, timestamp) AS close_odds,
       sum(price * held_ms) / sum(held_ms) AS weighted_odds,
       sqrt(coalesce(sum(move * move), 0)) AS volatility, max(fall) AS max_fall
FROM steps
GROUP BY ALL
