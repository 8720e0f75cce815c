-- needs: stream_ticks
SELECT market_id, (timestamp // 30000 - step) * 30000 AS window_start, count(*) AS changes,
       count(*) FILTER (batb_amount = 0 OR batl_amount = 0) AS withdrawals,
       greatest(max(batb_amount), max(batl_amount)) AS largest_offer
FROM (SELECT *, unnest([0, 1]) AS step FROM stream_ticks)
WHERE market_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
