-- needs: odds_wide, append_odds_history, merge_odds_history
WITH verdicts AS (
    SELECT market_id, bool_or(taken_by = 'volume') AS appended, bool_or(taken_by = 'tick') AS is_new
    FROM (
        SELECT market_id, id, timestamp, image, 'neither' AS taken_by FROM odds_wide
        UNION ALL SELECT market_id, id, timestamp, image, 'volume' FROM append_odds_history
        UNION ALL SELECT market_id, id, timestamp, image, 'tick' FROM merge_odds_history
    )
    GROUP BY market_id, id, timestamp, image
)
SELECT market_id, count(*) AS ticks, count(*) FILTER (NOT is_new) AS already_stored,
       count(*) FILTER (is_new AND NOT appended) AS would_be_lost,
       count(*) FILTER (appended AND NOT is_new) AS would_be_repeated
FROM verdicts
GROUP BY market_id
