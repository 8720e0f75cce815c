SELECT market_id, selection_id, timestamp, count(*) AS n, count(DISTINCT as_of) AS loads,
       count(DISTINCT [image]) AS messages,
       count(DISTINCT [batb_odds, batb_amount, batl_odds, batl_amount]) AS prices
FROM odds_history
GROUP BY ALL
HAVING n > 1
