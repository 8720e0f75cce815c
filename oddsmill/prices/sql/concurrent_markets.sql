WITH spans AS (
    SELECT market_id, min(timestamp) AS opens, max(timestamp) AS ends
    FROM odds_history
    WHERE timestamp >= 1.7e12 AND timestamp < 1.8e12
    GROUP BY market_id
), live AS (
    SELECT *, unnest(generate_series(opens // 3600000, ends // 3600000)) * 3600000 AS hour_start
    FROM spans
), levels AS (
    SELECT hour_start, instant, count(*) AS live_markets,
           count(*) FILTER (instant BETWEEN opens AND ends) AS at_once
    FROM (SELECT DISTINCT hour_start, greatest(opens, hour_start) AS instant FROM live)
    JOIN live USING (hour_start)
    GROUP BY ALL
)
SELECT hour_start, live_markets, max(at_once) AS peak_markets,
       first(instant ORDER BY at_once DESC, instant) AS peak_time
FROM levels
GROUP BY ALL
