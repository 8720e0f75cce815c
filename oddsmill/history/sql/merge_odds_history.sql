-- needs: odds_wide
SELECT w.*, w.change_time::DATE AS change_date
FROM odds_wide w
ANTI JOIN odds_history h
    ON h.market_id = w.market_id AND h.id = w.id
    AND h.timestamp IS NOT DISTINCT FROM w.timestamp AND h.image IS NOT DISTINCT FROM w.image
