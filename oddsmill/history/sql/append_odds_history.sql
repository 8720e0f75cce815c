-- needs: odds_wide
SELECT * FROM odds_wide ANTI JOIN odds_history USING (mkt_id, total_matched, change_time)
