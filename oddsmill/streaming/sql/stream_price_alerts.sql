-- needs: runner_changes
WITH quotes AS (
    SELECT market_id, id, timestamp AS pt, line_id, max(batb[1][2]) AS odds
    FROM runner_changes
    WHERE market_id IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL AND batb[1][2] > 1
    GROUP BY ALL
), accepted AS (
    SELECT * FROM quotes
    QUALIFY (pt <= max(pt) OVER (
        PARTITION BY market_id, id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT market_id, id, pt, line_id, lag(odds) OVER runner AS previous_odds, odds,
       odds / lag(odds) OVER runner - 1 AS move
FROM accepted
WINDOW runner AS (PARTITION BY market_id, id ORDER BY line_id)
QUALIFY abs(move) > 0.2 + 1e-9
