WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, id, timestamp, image ORDER BY as_of) = 1
              AS is_new
    FROM odds_history
), loads AS (
    SELECT as_of, count(*) AS rows_added,
           (sum(count(*)) OVER (ORDER BY as_of))::BIGINT AS row_count,
           count(*) FILTER (is_new) AS new_ticks,
           max(max(timestamp) FILTER (timestamp >= 1.7e12 AND timestamp < 1.8e12))
               OVER (ORDER BY as_of) AS latest_timestamp
    FROM marked
    GROUP BY as_of
)
SELECT *, (latest_timestamp > coalesce(lag(latest_timestamp) OVER (ORDER BY as_of), 0)) IS TRUE
          AS fresh
FROM loads
