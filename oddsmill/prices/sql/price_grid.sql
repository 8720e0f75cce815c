-- needs: back_points
WITH grid AS (
    SELECT market_id, id,
           unnest(generate_series((min(timestamp) + 299999) // 300000, max(timestamp) // 300000))
               * 300000 AS grid_time
    FROM back_points
    GROUP BY market_id, id
)
SELECT g.*, price, grid_time - timestamp AS age_ms
FROM grid g
ASOF JOIN back_points p ON p.market_id = g.market_id AND p.id = g.id AND grid_time >= timestamp
