-- needs: newest_entries, looked_up_books
-- The examples that the model of matched money scores.
SELECT market_id, start_time,
       max(total_matched) FILTER (fetched_at < start_time) AS early_volume,
       max(total_matched) FILTER (fetched_at >= start_time) AS final_volume
FROM (SELECT market_id, floor(epoch(starts_at))::BIGINT AS start_time FROM newest_entries)
JOIN looked_up_books USING (market_id)
WHERE total_matched >= 0 AND start_time >= 1711065600
GROUP BY market_id, start_time
HAVING early_volume IS NOT NULL AND final_volume IS NOT NULL
