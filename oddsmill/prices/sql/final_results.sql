SELECT market_id, selection_id AS id, first(status ORDER BY settled_at DESC, status DESC) AS status
FROM runner_results
GROUP BY ALL
