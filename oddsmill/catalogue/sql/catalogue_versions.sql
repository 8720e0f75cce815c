-- needs: catalogue_entries
WITH kept AS (
    SELECT *, to_json((market_start_time, event_name, competition_name, in_play)) AS details
    FROM catalogue_entries
    QUALIFY age = min(age) OVER (PARTITION BY market_id, fetched_at)
), flagged AS (
    SELECT *, details IS DISTINCT FROM
              lag(details) OVER (PARTITION BY market_id ORDER BY fetched_at) AS starts
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY market_id ORDER BY fetched_at) AS version
    FROM flagged
)
SELECT market_id, version, market_start_time, event_name, competition_name, in_play,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY market_id ORDER BY version) AS valid_to,
       count(*) AS lookups
FROM numbered
GROUP BY market_id, version, market_start_time, event_name, competition_name, in_play
