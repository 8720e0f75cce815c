-- needs: back_points, final_results
WITH openings AS (
    SELECT market_id, id, min(timestamp) AS opened_at, arg_min(price, timestamp) AS price
    FROM back_points
    GROUP BY ALL
), picks AS (
    SELECT * FROM openings
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY price, id) = 1
        AND count(*) OVER (PARTITION BY market_id) >= 2
), days AS (
    SELECT (make_timestamp(opened_at * 1000) + INTERVAL 8 HOUR)::DATE AS local_date,
           count(*) AS bets, count(*) FILTER (status = 'WINNER') AS wins,
           sum(CASE WHEN status = 'WINNER' THEN price ELSE 0 END) AS returned
    FROM picks JOIN final_results USING (market_id, id)
    WHERE status IN ('WINNER', 'LOSER')
    GROUP BY local_date
)
SELECT *, sum(returned) OVER (ORDER BY local_date) / sum(bets) OVER (ORDER BY local_date)
          AS return_to_date
FROM days
