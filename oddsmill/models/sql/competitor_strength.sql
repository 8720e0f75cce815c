-- needs: final_results
WITH RECURSIVE sides AS (
    SELECT * FROM final_results
    QUALIFY list_sort(list(status) OVER (PARTITION BY market_id)) = ['LOSER', 'WINNER']
), games AS MATERIALIZED (
    SELECT a.id, b.id AS opponent, a.status = 'WINNER' AS won
    FROM sides a JOIN sides b ON a.market_id = b.market_id AND a.id <> b.id
), ratings AS (
    SELECT DISTINCT 0 AS step, id, 1::DOUBLE AS s FROM games
    UNION ALL
    SELECT own.step + 1, own.id,
           (count(*) FILTER (won) + 1) / (2 / (own.s + 1) + sum(1 / (own.s + other.s)))
    FROM games JOIN ratings own ON own.id = games.id JOIN ratings other ON other.id = opponent
    WHERE own.step < 20
    GROUP BY own.step, own.id, own.s
)
SELECT id AS selection_id, count(*) AS matches, count(*) FILTER (won) AS wins, s AS strength
FROM games JOIN ratings USING (id)
WHERE step = 20
GROUP BY id, s
