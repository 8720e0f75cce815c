-- needs: feed_ticks, market_runners, catalogue_entries
SELECT t.*,
       CASE WHEN t.market_id IS NULL OR t.id IS NULL THEN 'missing_id'
            WHEN t.market_id NOT IN (SELECT market_id FROM catalogue_entries) THEN 'unknown_market'
            ELSE 'unknown_runner' END AS reason
FROM feed_ticks t ANTI JOIN market_runners r ON r.mkt_id = t.market_id AND r.selection_id = t.id
