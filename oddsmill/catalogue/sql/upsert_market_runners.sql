-- needs: entry_runners, catalogue_entries
WITH periods AS (
    SELECT market_id AS mkt_id, fetched_at < 1711929600 AS is_old, min(age) AS age
    FROM catalogue_entries
    GROUP BY ALL
), versions AS (
    SELECT *, CASE WHEN is_old THEN 1711929600 ELSE 1712620800 END::BIGINT AS as_of,
           count(*) OVER (PARTITION BY mkt_id, selection_id) AS listings,
           count(*) OVER (
               PARTITION BY mkt_id, selection_id, competition_name, opendate, eventtype_name,
                            runner_name, total_matched
           ) AS equal_listings
    FROM entry_runners JOIN periods USING (mkt_id, age)
)
SELECT competition_name, as_of, opendate, eventtype_name, mkt_id, runner_name, selection_id,
       total_matched,
       CASE WHEN is_old THEN 'kept' WHEN listings = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM versions
WHERE listings = 1 OR is_old = (equal_listings = 2)
