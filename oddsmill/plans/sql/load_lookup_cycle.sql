-- needs: runner_changes, merge_odds_history, seen_market_catalogue
WITH arrivals AS (
    SELECT market_id, [market_id, id, timestamp::VARCHAR, image] AS tick,
           min(if(received_at < TIMESTAMP '2024-04-01', 1, 2)) AS arrived
    FROM runner_changes JOIN feed_lines USING (line_id)
    WHERE market_id IS NOT NULL
    GROUP BY ALL
), fates AS (
    SELECT DISTINCT [market_id, id, timestamp::VARCHAR, image] AS tick, 'stored' AS fate
    FROM odds_history
    UNION ALL
    SELECT [market_id, id, timestamp::VARCHAR, image], 'loadable'
    FROM merge_odds_history SEMI JOIN seen_market_catalogue USING (market_id)
), ticks AS (
    -- A market is known from the run after the one that first saw it.
    SELECT market_id, arrived,
           CASE fate WHEN 'stored' THEN 0
                     WHEN 'loadable' THEN min(arrived) OVER (PARTITION BY market_id) + 1
                     ELSE 4 END AS loaded
    FROM arrivals LEFT JOIN fates ON arrivals.tick IS NOT DISTINCT FROM fates.tick
)
SELECT run::INTEGER AS run, market_id,
       (row_number() OVER (PARTITION BY run ORDER BY market_id) - 1) // 1000 AS batch,
       count(*) AS ticks, count(*) FILTER (loaded = run) AS added,
       count(*) FILTER (loaded > run) AS waiting
FROM (SELECT *, unnest(range(arrived, 4)) AS run FROM ticks)
GROUP BY run, market_id
