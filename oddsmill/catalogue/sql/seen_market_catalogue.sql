-- needs: newest_entries, markets_seen
SELECT market_id, market_name, market_start_time, total_matched, competition_name, eventtype_id,
       eventtype_name, event_name, open_date, coalesce(len(runners), 0)::INTEGER AS runner_count,
       fetched_at
FROM newest_entries JOIN markets_seen USING (market_id)
WHERE is_match_odds
