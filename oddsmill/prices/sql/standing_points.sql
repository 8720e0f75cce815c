-- needs: back_points
-- Every runner's latest point, if any, at every point time of its market.
WITH slots AS (
    SELECT * FROM (SELECT DISTINCT market_id, timestamp FROM back_points)
    JOIN (SELECT DISTINCT market_id, id FROM back_points) USING (market_id)
)
SELECT s.*, p.price, s.timestamp - p.timestamp AS age_ms
FROM slots s
ASOF LEFT JOIN back_points p
    ON p.market_id = s.market_id AND p.id = s.id AND s.timestamp >= p.timestamp
