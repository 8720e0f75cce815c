SELECT eventtype_name, market_id,
       (sum(count(*)) OVER (PARTITION BY eventtype_name))::BIGINT AS sport_rows,
       count(*) AS estimated_rows
FROM odds_history
GROUP BY eventtype_name, market_id
QUALIFY estimated_rows * 500 >= sport_rows
