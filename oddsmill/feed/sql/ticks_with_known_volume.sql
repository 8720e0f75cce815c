-- needs: feed_ticks, catalogue_entries
WITH lookups AS (
    SELECT * FROM catalogue_entries
    QUALIFY age = min(age) OVER (PARTITION BY market_id, fetched_at)
)
SELECT t.*, e.fetched_at, e.total_matched, e.in_play
FROM feed_ticks t
ASOF LEFT JOIN lookups e ON e.market_id = t.market_id AND t.timestamp >= e.fetched_at * 1000
