-- needs: looked_up_books
SELECT response_id, fetched_at, book_pos, market_id, total_matched, age,
       (place - 1)::INTEGER AS runner_pos, runner.selectionId AS selection_id,
       runner.status IS NOT DISTINCT FROM 'ACTIVE' AS is_active,
       runner.ex.availableToBack AS back, runner.ex.availableToLay AS lay
FROM (
    SELECT *, unnest(runners) AS runner, generate_subscripts(runners, 1) AS place
    FROM looked_up_books
)
