-- needs: final_results, timed_history
WITH starts AS (
    SELECT market_id, first(opendate ORDER BY as_of DESC, opendate DESC) AS start
    FROM odds_history
    WHERE opendate IS NOT NULL
    GROUP BY market_id
), runners AS (
    SELECT market_id, id,
           first(batb_odds ORDER BY published, batb_odds DESC) AS opening_odds,
           first(batb_odds ORDER BY published DESC, batb_odds DESC) AS starting_odds,
           max(published) AS priced_at
    FROM timed_history JOIN starts USING (market_id)
    WHERE published < start * 1000 AND batb_odds > 1
    GROUP BY market_id, id
)
SELECT runners.*, opening_odds / starting_odds - 1 AS opening_edge,
       CASE status WHEN 'WINNER' THEN 1 WHEN 'LOSER' THEN 0 END AS won
FROM runners LEFT JOIN final_results USING (market_id, id)
