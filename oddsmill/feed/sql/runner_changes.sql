-- needs: market_changes
SELECT line_id, image, timestamp, is_image, market_pos, market_id,
       (place - 1)::INTEGER AS runner_pos, runner.id AS id, runner.batb AS batb, runner.batl AS batl
FROM (SELECT *, unnest(rc) AS runner, generate_subscripts(rc, 1) AS place FROM market_changes)
