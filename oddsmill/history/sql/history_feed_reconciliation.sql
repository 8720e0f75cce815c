-- needs: feed_ticks
WITH sent AS (
    SELECT market_id, [market_id, id, timestamp::VARCHAR, image] AS tick,
           [batb_odds, batb_amount, batl_odds, batl_amount] AS prices
    FROM feed_ticks
), kept AS (
    SELECT market_id, [market_id, id, timestamp::VARCHAR, image] AS tick,
           [batb_odds, batb_amount, batl_odds, batl_amount] AS prices
    FROM odds_history
), ticks AS (
    SELECT coalesce(sent.market_id, kept.market_id) AS market, count(kept.prices) AS copies,
           count(sent.prices) > 0 AS was_sent,
           bool_or(sent.prices IS DISTINCT FROM kept.prices) AS differs
    FROM sent FULL JOIN kept ON sent.tick IS NOT DISTINCT FROM kept.tick
    GROUP BY market, sent.tick, kept.tick
)
SELECT market AS market_id, count(*) AS ticks, count(*) FILTER (NOT differs) AS intact,
       count(*) FILTER (differs AND was_sent AND copies > 0) AS altered,
       count(*) FILTER (copies = 0) AS missing, count(*) FILTER (NOT was_sent) AS unsourced,
       sum(greatest(copies - 1, 0))::BIGINT AS surplus_rows
FROM ticks
GROUP BY market
