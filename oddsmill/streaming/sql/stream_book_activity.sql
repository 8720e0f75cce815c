-- needs: looked_up_books, market_changes
SELECT response_id, book_pos, fetched_at, b.market_id,
       count(timestamp) AS updates, max(timestamp) AS last_pt
FROM looked_up_books b
LEFT JOIN market_changes c
    ON c.market_id = b.market_id
    AND timestamp BETWEEN fetched_at * 1000 - 2000 AND fetched_at * 1000
GROUP BY ALL
