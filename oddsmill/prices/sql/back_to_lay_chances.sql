WITH prices AS (
    SELECT market_id, id, timestamp,
           max(batb_odds) FILTER (batb_odds > 1) AS back,
           min(batl_odds) FILTER (batl_odds > 1) AS lay
    FROM odds_history
    WHERE timestamp >= 1.7e12 AND timestamp < 1.8e12
    GROUP BY ALL
), first_backs AS (
    SELECT market_id, id, min(timestamp) AS back_time, back AS back_odds
    FROM prices
    WHERE back IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, id, back_time, back_odds, timestamp AS lay_time, lay AS lay_odds,
       back_odds / lay AS ratio
FROM first_backs JOIN prices USING (market_id, id)
WHERE lay IS NOT NULL AND timestamp > back_time
QUALIFY row_number() OVER (
    PARTITION BY market_id, id ORDER BY round(back_odds / lay, 9) DESC, timestamp, back_time
) = 1
