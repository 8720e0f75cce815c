-- needs: back_points
WITH days AS (
    SELECT (make_timestamp(timestamp * 1000) + INTERVAL 8 HOUR)::DATE AS local_date, market_id, id,
           arg_min(price, timestamp) AS first_odds, arg_max(price, timestamp) AS last_odds,
           1 / last_odds - 1 / first_odds AS shift
    FROM back_points
    GROUP BY local_date, market_id, id
    HAVING count(*) >= 2
)
SELECT local_date,
       (row_number() OVER (
           PARTITION BY local_date ORDER BY round(abs(shift), 9) DESC, market_id, id
       ))::INTEGER AS place,
       * EXCLUDE (local_date)
FROM days
QUALIFY place <= 10
