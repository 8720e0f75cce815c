SELECT *, count(*) OVER (PARTITION BY market_id, id, timestamp, image) AS copies
FROM odds_history
QUALIFY row_number() OVER (
    PARTITION BY market_id, id, timestamp, image
    ORDER BY as_of, as_of_time, match_start_time NULLS FIRST, change_time NULLS FIRST,
             competition_name NULLS FIRST, opendate NULLS FIRST, eventtype_name NULLS FIRST,
             runner_name NULLS FIRST, total_matched NULLS FIRST,
             batb_odds NULLS FIRST, batb_amount NULLS FIRST,
             batl_odds NULLS FIRST, batl_amount NULLS FIRST
) = 1
