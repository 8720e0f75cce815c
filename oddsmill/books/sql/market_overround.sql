-- needs: looked_up_books, book_runners
WITH sums AS (
    SELECT response_id, book_pos, count(*) AS runners,
           CASE WHEN count(*) >= 2 AND count(*) FILTER (back[1].price > 1) = count(*)
                THEN sum(1 / back[1].price) END AS back_overround,
           CASE WHEN count(*) >= 2 AND count(*) FILTER (lay[1].price > 1) = count(*)
                THEN sum(1 / lay[1].price) END AS lay_overround
    FROM book_runners
    WHERE is_active
    GROUP BY response_id, book_pos
)
SELECT response_id, book_pos, fetched_at, market_id,
       coalesce(sums.runners, 0)::INTEGER AS active_runners, back_overround, lay_overround
FROM looked_up_books LEFT JOIN sums USING (response_id, book_pos)
