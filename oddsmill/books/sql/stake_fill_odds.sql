-- needs: book_runners
WITH ladders AS (
    SELECT market_id, runner_pos, unnest(['back', 'lay']) AS side, selection_id,
           unnest([back, lay]) AS ladder
    FROM book_runners
    WHERE age = 1 AND is_active
), takes AS (
    SELECT market_id, runner_pos, side, place, offer.price AS price,
           least(offer.size, greatest(0, 100 - coalesce(sum(offer.size) OVER earlier, 0))) AS taken
    FROM (SELECT *, unnest(ladder) AS offer, generate_subscripts(ladder, 1) AS place FROM ladders)
    WHERE offer.price > 1 AND offer.size > 0
    WINDOW earlier AS (
        PARTITION BY market_id, runner_pos, side ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT market_id, runner_pos, side, selection_id, coalesce(sum(taken), 0) AS filled,
       sum(taken * price) / sum(taken) AS average_odds, arg_min(price, place) AS best_odds
FROM ladders LEFT JOIN takes USING (market_id, runner_pos, side)
GROUP BY ALL
