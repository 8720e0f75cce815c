-- needs: runner_changes
WITH ticks AS (
    SELECT CASE WHEN bool_or(is_image) THEN 'snapshot' ELSE 'change' END AS kind,
           market_id, image, timestamp, id,
           max(batb)[1][2] AS batb_odds, max(batb)[1][3] AS batb_amount,
           max(batl)[1][2] AS batl_odds, max(batl)[1][3] AS batl_amount
    FROM runner_changes
    GROUP BY market_id, image, timestamp, id
)
SELECT kind,
       row_number() OVER (
           PARTITION BY kind
           ORDER BY market_id NULLS FIRST, timestamp NULLS FIRST, image NULLS FIRST, id NULLS FIRST
       ) AS position,
       * EXCLUDE (kind)
FROM ticks
