-- needs: market_changes
WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY market_id ORDER BY timestamp) AS gap
    FROM market_changes
    WHERE market_id IS NOT NULL AND timestamp IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY market_id ORDER BY timestamp)
              AS session
    FROM gaps
)
SELECT market_id, min(timestamp) AS first_pt, max(timestamp) AS last_pt, count(*) AS updates,
       count(*) FILTER (is_image) AS images
FROM sessions
GROUP BY market_id, session
