-- needs: feed_ticks, market_changes
WITH resets AS (
    SELECT DISTINCT market_id, timestamp AS reset_at FROM market_changes
    WHERE is_image AND timestamp IS NOT NULL
), carried AS (
    SELECT market_id, image, timestamp, id,
           last_value(CASE WHEN batb_odds IS NOT NULL
                           THEN {'sent': timestamp, 'odds': batb_odds, 'amount': batb_amount} END
                      IGNORE NULLS) OVER earlier AS back,
           last_value(CASE WHEN batl_odds IS NOT NULL
                           THEN {'sent': timestamp, 'odds': batl_odds, 'amount': batl_amount} END
                      IGNORE NULLS) OVER earlier AS lay
    FROM feed_ticks
    WHERE market_id IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW earlier AS (PARTITION BY market_id, id ORDER BY timestamp, image NULLS FIRST)
), standing AS (
    SELECT c.market_id, image, timestamp, id,
           CASE WHEN back.amount IS DISTINCT FROM 0 AND (back.sent < reset_at) IS NOT TRUE
                THEN back END AS b,
           CASE WHEN lay.amount IS DISTINCT FROM 0 AND (lay.sent < reset_at) IS NOT TRUE
                THEN lay END AS l
    FROM carried c ASOF LEFT JOIN resets r ON c.market_id = r.market_id AND timestamp >= reset_at
)
SELECT market_id, image, timestamp, id,
       b.odds AS batb_odds, b.amount AS batb_amount, l.odds AS batl_odds, l.amount AS batl_amount,
       timestamp - b.sent AS back_age_ms, timestamp - l.sent AS lay_age_ms
FROM standing
