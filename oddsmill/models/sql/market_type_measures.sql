-- needs: back_points
WITH runners AS (
    SELECT market_id, count(*) AS points, 1 / arg_min(price, timestamp) AS chance,
           max(1 / price) - min(1 / price) AS swing
    FROM back_points
    GROUP BY market_id, id
)
SELECT market_id, ln(sum(points)) AS activity, max(chance) AS top_chance, max(swing) AS swing
FROM runners
GROUP BY market_id
