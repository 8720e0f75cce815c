-- needs: match_schedule, newest_entries
SELECT s.* EXCLUDE (position),
       '2024-03-31T21:00:00Z' AS window_start, '2024-04-01T09:00:00Z' AS window_end,
       floor(epoch(starts_at))::BIGINT - 1711929600 AS seconds_to_start
FROM match_schedule s JOIN newest_entries USING (market_id)
WHERE starts_at BETWEEN TIMESTAMP '2024-03-31 21:00:00' AND TIMESTAMP '2024-04-01 09:00:00'
