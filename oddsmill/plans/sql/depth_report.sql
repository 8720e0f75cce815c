-- needs: book_runners, match_schedule
WITH home AS (
    SELECT market_id, back, lay, unnest(range(greatest(len(back), len(lay), 3))) AS level
    FROM book_runners
    WHERE age = 1 AND runner_pos = 0 AND total_matched > 10000
)
SELECT level::INTEGER AS level,
       back[level + 1].price AS backs, back[level + 1].size AS backs_sizes,
       lay[level + 1].price AS lays, lay[level + 1].size AS lays_sizes,
       s.* EXCLUDE (position)
FROM home JOIN match_schedule s USING (market_id)
