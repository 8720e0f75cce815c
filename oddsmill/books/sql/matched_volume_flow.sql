-- needs: looked_up_books
WITH readings AS (
    SELECT market_id, fetched_at // 3600 * 3600 AS hour_start,
           max(max(total_matched)) OVER in_time AS high,
           max(total_matched) < lag(max(total_matched)) OVER in_time AS fell
    FROM looked_up_books
    WHERE total_matched IS NOT NULL
    GROUP BY market_id, fetched_at
    WINDOW in_time AS (PARTITION BY market_id ORDER BY fetched_at)
)
SELECT market_id, hour_start, count(*) AS readings, max(high) AS running_total,
       max(high) - lag(max(high)) OVER (PARTITION BY market_id ORDER BY hour_start)
           AS newly_matched,
       count(*) FILTER (fell) AS falls
FROM readings
GROUP BY market_id, hour_start
