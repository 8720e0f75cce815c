-- needs: feed_ticks, market_runners
SELECT make_timestamp(as_of * 1000000) + INTERVAL 16 HOUR AS as_of_time,
       make_timestamp(opendate * 1000000) + INTERVAL 8 HOUR AS match_start_time,
       make_timestamp(timestamp * 1000) + INTERVAL 8 HOUR AS change_time,
       r.*, t.*
FROM market_runners r JOIN feed_ticks t ON r.mkt_id = t.market_id AND r.selection_id = t.id
