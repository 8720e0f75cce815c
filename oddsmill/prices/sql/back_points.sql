SELECT market_id, id, timestamp, max(batb_odds) AS price
FROM odds_history
WHERE timestamp >= 1.7e12 AND timestamp < 1.8e12 AND batb_odds > 1
GROUP BY ALL
