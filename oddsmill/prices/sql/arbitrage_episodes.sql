-- needs: standing_points
WITH instants AS (
    SELECT market_id, timestamp, sum(1 / price) AS overround,
           count(*) >= 2 AND count(*) FILTER (age_ms <= 5000) = count(*)
               AND sum(1 / price) < 1 - 1e-9 AS is_open
    FROM standing_points
    GROUP BY market_id, timestamp
), runs AS (
    SELECT *, count(*) FILTER (NOT is_open) OVER (PARTITION BY market_id ORDER BY timestamp) AS run
    FROM instants
)
SELECT market_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS instants, min(overround) AS best_overround
FROM runs
WHERE is_open
GROUP BY market_id, run
