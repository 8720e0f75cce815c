-- needs: newest_entries, followed_sports
SELECT row_number() OVER (ORDER BY starts_at NULLS LAST, market_id) AS position,
       market_id, strftime(starts_at, '%d/%m/%y %H:%M') AS market_start_time,
       total_matched, competition_name, eventtype_name,
       CASE WHEN cut > 0 THEN left(event_name, cut - 1) ELSE event_name END AS home,
       CASE WHEN cut > 0 THEN substr(event_name, cut + 3) END AS away
FROM (SELECT *, strpos(event_name, ' v ') AS cut FROM newest_entries)
WHERE is_match_odds AND eventtype_id IN (SELECT eventtype_id FROM followed_sports)
