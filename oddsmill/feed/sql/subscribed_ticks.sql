-- needs: feed_ticks, newest_entries
SELECT t.*, e.eventtype_id
FROM feed_ticks t JOIN newest_entries e USING (market_id)
WHERE e.eventtype_id IN ('2', '4', '61420') AND e.is_match_odds AND e.in_play IS NOT FALSE
