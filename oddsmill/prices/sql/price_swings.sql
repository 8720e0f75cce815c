-- needs: back_points
SELECT *, count(*) OVER trail AS trail_points, avg(price) OVER trail AS trail_mean,
       price / avg(price) OVER trail - 1 AS move
FROM back_points
WINDOW trail AS (
    PARTITION BY market_id, id ORDER BY timestamp RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING
)
QUALIFY abs(move) > 0.2 + 1e-9
