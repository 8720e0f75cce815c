-- needs: market_runners
SELECT h.* REPLACE (
           CASE WHEN h.opendate IS NULL AND r.opendate IS NOT NULL
                THEN make_timestamp(r.opendate * 1000000) + INTERVAL 8 HOUR
                ELSE h.match_start_time END AS match_start_time,
           coalesce(h.competition_name, r.competition_name) AS competition_name,
           coalesce(h.opendate, r.opendate) AS opendate,
           coalesce(h.eventtype_name, r.eventtype_name) AS eventtype_name,
           coalesce(h.runner_name, r.runner_name) AS runner_name
       ),
       (h.competition_name IS NULL AND r.competition_name IS NOT NULL)::INTEGER
       + (h.opendate IS NULL AND r.opendate IS NOT NULL)::INTEGER
       + (h.eventtype_name IS NULL AND r.eventtype_name IS NOT NULL)::INTEGER
       + (h.runner_name IS NULL AND r.runner_name IS NOT NULL)::INTEGER AS filled
FROM odds_history h JOIN market_runners r USING (mkt_id, selection_id)
WHERE filled > 0
