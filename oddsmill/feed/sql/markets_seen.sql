-- needs: feed_ticks
SELECT DISTINCT market_id FROM feed_ticks
