-- needs: standing_points
WITH favourites AS (
    SELECT market_id, timestamp, first(id ORDER BY price, id) AS new_id, min(price) AS new_odds
    FROM standing_points
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, timestamp,
       lag(new_id) OVER (PARTITION BY market_id ORDER BY timestamp) AS old_id, new_id, new_odds
FROM favourites
QUALIFY old_id <> new_id
