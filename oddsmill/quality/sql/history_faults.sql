SELECT *,
       list_count([
           as_of_time::VARCHAR, match_start_time::VARCHAR, change_time::VARCHAR, competition_name,
           as_of::VARCHAR, opendate::VARCHAR, eventtype_name, mkt_id, runner_name, selection_id,
           total_matched::VARCHAR, market_id, image, timestamp::VARCHAR, id
       ]) < 15 AS has_null,
       NOT regexp_full_match(market_id, '1\.[0-9]+') AS bad_market_id,
       [NOT (t >= 1.7e9 AND t < 1.8e9 OR t >= 1.7e12 AND t < 1.8e12)
        FOR t IN [timestamp, as_of, opendate]] AS bad_times
FROM odds_history
