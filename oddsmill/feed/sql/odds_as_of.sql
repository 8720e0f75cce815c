-- needs: quote_history, market_changes
WITH resets AS (
    SELECT market_id, max(timestamp) AS reset_at FROM market_changes
    WHERE is_image AND timestamp <= 1711929600000
    GROUP BY market_id
)
SELECT market_id, id, batb_odds, batb_amount, batl_odds, batl_amount,
       timestamp AS last_timestamp, reset_at
FROM quote_history LEFT JOIN resets USING (market_id)
WHERE timestamp <= 1711929600000 AND (timestamp < reset_at) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY market_id, id ORDER BY timestamp DESC, image DESC NULLS LAST
) = 1
