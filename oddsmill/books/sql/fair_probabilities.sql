-- needs: book_runners, market_overround
-- The exponent is found by bisection, one binary digit at a time.
WITH priced AS (
    SELECT response_id, book_pos, runner_pos, r.market_id, selection_id, back[1].price AS price
    FROM book_runners r JOIN market_overround USING (response_id, book_pos)
    WHERE is_active AND back_overround IS NOT NULL
), solved AS (
    SELECT response_id, book_pos,
           list_reduce(
               [pow(2, 20 - digit) FOR digit IN range(70)],
               lambda k, step: k + step * (list_sum([pow(p, -k - step) FOR p IN prices]) >= 1)::INT,
               0::DOUBLE
           ) AS exponent
    FROM (SELECT response_id, book_pos, list(price) AS prices FROM priced GROUP BY ALL)
)
SELECT *, pow(1 / price, exponent) AS probability
FROM priced JOIN solved USING (response_id, book_pos)
