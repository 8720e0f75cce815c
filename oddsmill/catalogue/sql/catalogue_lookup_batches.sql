-- needs: markets_seen, catalogue_entries
SELECT market_id,
       (row_number() OVER (ORDER BY market_id) - 1) // 1000 AS batch,
       ((row_number() OVER (ORDER BY market_id) - 1) % 1000)::INTEGER AS slot,
       market_id IN (SELECT market_id FROM catalogue_entries) AS known
FROM markets_seen
WHERE market_id IS NOT NULL
