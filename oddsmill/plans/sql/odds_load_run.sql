-- needs: merge_odds_history, seen_market_catalogue
SELECT * FROM odds_history
UNION ALL
SELECT * EXCLUDE (change_date)
FROM merge_odds_history
WHERE market_id IN (SELECT market_id FROM seen_market_catalogue)
