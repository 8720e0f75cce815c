-- needs: newest_entries
SELECT market_id AS mkt_id, market_name, competition_name, opendate, eventtype_id, eventtype_name,
       total_matched,
       coalesce(array_to_string([r.runnerName FOR r IN runners], '-verse-'), '') AS runners_names,
       coalesce(array_to_string([r.selectionId FOR r IN runners], '-'), '') AS runners_ids
FROM newest_entries
WHERE len(runners) > 0
