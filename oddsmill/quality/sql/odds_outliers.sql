WITH sides AS (
    SELECT market_id, id, timestamp, image,
           unnest(['back', 'lay']) AS side, unnest([batb_odds, batl_odds]) AS odds
    FROM odds_history
)
SELECT *, quantile_cont(odds, 0.25) OVER runner AS q1, quantile_cont(odds, 0.75) OVER runner AS q3
FROM sides
WHERE odds > 1
WINDOW runner AS (PARTITION BY market_id, id, side)
QUALIFY odds < q1 - 1.5 * (q3 - q1) - 1e-9 OR odds > q3 + 1.5 * (q3 - q1) + 1e-9
