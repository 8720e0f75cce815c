-- needs: book_runners
SELECT market_id, runner_pos, level::INTEGER AS level, selection_id, is_active,
       back[level + 1].price AS back_price, back[level + 1].size AS back_size,
       lay[level + 1].price AS lay_price, lay[level + 1].size AS lay_size
FROM (SELECT *, unnest(range(greatest(len(back), len(lay), 1))) AS level FROM book_runners)
WHERE age = 1 AND is_active
UNION ALL
SELECT market_id, runner_pos, 0, selection_id, is_active, NULL, NULL, NULL, NULL
FROM book_runners
WHERE age = 1 AND NOT is_active
