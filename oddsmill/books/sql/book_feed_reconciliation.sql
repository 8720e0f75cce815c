-- needs: book_runners, feed_ticks
SELECT response_id, book_pos, runner_pos, fetched_at, r.market_id, selection_id,
       back[1].price AS book_odds, t.timestamp AS tick_timestamp,
       CASE WHEN batb_amount IS DISTINCT FROM 0 THEN batb_odds END AS feed_odds,
       CASE WHEN t.timestamp IS NULL THEN 'no_tick'
            WHEN book_odds IS NOT DISTINCT FROM feed_odds THEN 'agree'
            ELSE 'differ' END AS verdict
FROM book_runners r
LEFT JOIN (SELECT * FROM feed_ticks WHERE batb_odds IS NOT NULL) t
    ON t.market_id = r.market_id AND t.id = r.selection_id
    AND t.timestamp BETWEEN fetched_at * 1000 - 30000 AND fetched_at * 1000
WHERE is_active AND r.market_id IN (SELECT market_id FROM feed_ticks)
QUALIFY row_number() OVER (
    PARTITION BY response_id, book_pos, runner_pos ORDER BY t.timestamp DESC, image DESC NULLS LAST
) = 1
