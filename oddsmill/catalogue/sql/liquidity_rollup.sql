-- needs: newest_entries
SELECT CASE grouping(eventtype_name, competition_name)
            WHEN 0 THEN 'competition' WHEN 1 THEN 'sport' ELSE 'all' END AS scope,
       eventtype_name, competition_name,
       count(*) AS markets,
       count(*) FILTER (total_matched > 10000) AS liquid_markets,
       sum(total_matched) AS total_matched,
       first(market_id ORDER BY total_matched DESC, market_id)
           FILTER (total_matched IS NOT NULL) AS top_market_id
FROM newest_entries
GROUP BY ROLLUP (eventtype_name, competition_name)
