WITH quotes AS (
    SELECT DISTINCT market_id, id, timestamp, eventtype_name, opendate, batb_odds, batl_odds
    FROM odds_history
    WHERE timestamp >= 1.7e12 AND timestamp < 1.8e12 AND batb_odds > 1 AND batl_odds > 1
)
SELECT eventtype_name,
       CASE WHEN opendate IS NULL THEN 'unknown'
            WHEN timestamp < opendate * 1000 THEN 'before'
            ELSE 'during' END AS phase,
       count(*) AS quotes,
       count(*) FILTER (batl_odds < batb_odds) AS crossed,
       avg(batl_odds / batb_odds - 1) FILTER (batl_odds >= batb_odds) AS mean_spread,
       median(batl_odds / batb_odds - 1) FILTER (batl_odds >= batb_odds) AS median_spread
FROM quotes
GROUP BY ALL
