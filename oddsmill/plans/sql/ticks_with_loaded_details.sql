-- needs: feed_ticks, odds_wide, seen_market_catalogue
-- Every tick, with what a load into an empty history stores for it.
SELECT t.*, w.id IS NOT NULL AS loaded, competition_name, eventtype_name, runner_name, opendate,
       total_matched, change_time
FROM feed_ticks t
LEFT JOIN (SELECT * FROM odds_wide SEMI JOIN seen_market_catalogue USING (market_id)) w
    ON w.market_id = t.market_id AND w.id = t.id
    AND w.timestamp IS NOT DISTINCT FROM t.timestamp AND w.image IS NOT DISTINCT FROM t.image
