-- needs: timed_history
WITH ticks AS (
    SELECT published, as_of - published // 1000 AS delay
    FROM timed_history
    QUALIFY row_number() OVER (PARTITION BY market_id, id, timestamp, image ORDER BY as_of) = 1
)
SELECT (make_timestamp(published * 1000) + INTERVAL 8 HOUR)::DATE AS local_date, count(*) AS ticks,
       quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS worst_seconds, count(*) FILTER (delay > 86400) AS over_a_day
FROM ticks
GROUP BY local_date
