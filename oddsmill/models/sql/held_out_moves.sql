-- needs: back_points
-- The examples that the model of price moves scores.
SELECT *, (lead(price) OVER path > price)::INTEGER AS rose
FROM back_points
WINDOW path AS (PARTITION BY market_id, id ORDER BY timestamp)
QUALIFY timestamp >= 1711065600000
    AND lead(timestamp) OVER path <= timestamp + 30000 AND lead(price) OVER path <> price
