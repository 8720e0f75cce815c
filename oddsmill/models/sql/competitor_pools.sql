-- needs: market_runners
WITH RECURSIVE rivals AS (
    SELECT mkt_id, selection_id FROM market_runners
    WHERE runner_name IS DISTINCT FROM 'Draw'
    QUALIFY count(*) OVER (PARTITION BY mkt_id) = 2
), links AS MATERIALIZED (
    SELECT DISTINCT a.selection_id, b.selection_id AS opponent
    FROM rivals a JOIN rivals b ON a.mkt_id = b.mkt_id AND a.selection_id <> b.selection_id
), reach AS (
    SELECT selection_id, selection_id AS member FROM links
    UNION
    SELECT reach.selection_id, opponent FROM reach JOIN links ON links.selection_id = member
)
SELECT selection_id, min(member) AS pool_id, count(*) AS pool_size,
       (SELECT count(*) FROM links WHERE links.selection_id = reach.selection_id) AS opponents
FROM reach
GROUP BY selection_id
