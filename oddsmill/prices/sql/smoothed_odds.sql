-- needs: back_points
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER path AS step,
           pow(0.5, (timestamp - lag(timestamp) OVER path) / 30000) AS w
    FROM back_points
    WINDOW path AS (PARTITION BY market_id, id ORDER BY timestamp)
), walk AS (
    SELECT market_id, id, timestamp, price, price AS smoothed, step FROM steps WHERE step = 1
    UNION ALL
    SELECT s.market_id, s.id, s.timestamp, s.price, w * smoothed + (1 - w) * s.price, s.step
    FROM walk JOIN steps s
        ON s.market_id = walk.market_id AND s.id = walk.id AND s.step = walk.step + 1
)
SELECT * EXCLUDE (step) FROM walk
