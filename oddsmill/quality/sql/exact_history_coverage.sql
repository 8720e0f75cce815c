SELECT load_date, count(*) AS row_count, count(DISTINCT market_id) AS markets,
       count(DISTINCT id) AS competitors, count(DISTINCT (market_id, id, timestamp, image)) AS ticks
FROM (SELECT *, make_timestamp(as_of * 1000000)::DATE AS load_date FROM odds_history)
GROUP BY ROLLUP (load_date)
