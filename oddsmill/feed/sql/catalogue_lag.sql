-- needs: feed_ticks, catalogue_entries
SELECT market_id, first_lookup, min(timestamp) AS first_tick, count(*) AS ticks,
       count(*) FILTER ((timestamp >= first_lookup) IS NOT TRUE) AS waiting_ticks,
       first_lookup - min(timestamp) AS lag_ms
FROM feed_ticks
LEFT JOIN (
    SELECT market_id, min(fetched_at) * 1000 AS first_lookup FROM catalogue_entries GROUP BY ALL
) USING (market_id)
WHERE market_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY market_id, first_lookup
