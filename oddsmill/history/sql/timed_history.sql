-- Each row with its publish time in milliseconds, judged against its own load time.
SELECT *, CASE WHEN timestamp >= 1.7e12 AND timestamp < (as_of + 86400) * 1000 THEN timestamp
               WHEN timestamp >= 1.7e9 AND timestamp < as_of + 86400 THEN timestamp * 1000
          END AS published
FROM odds_history
