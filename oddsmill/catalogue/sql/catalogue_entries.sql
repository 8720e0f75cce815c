-- Every entry of every readable reply. A market's newest entry has age 1.
WITH replies AS (
    SELECT response_id, fetched_at,
           from_json(CASE WHEN json_valid(body) THEN body END, '{"result": [{
               "marketId": "VARCHAR", "marketName": "VARCHAR", "marketStartTime": "VARCHAR",
               "totalMatched": "DOUBLE", "marketType": "VARCHAR", "inPlay": "BOOLEAN",
               "competition": {"name": "VARCHAR"},
               "eventType": {"id": "VARCHAR", "name": "VARCHAR"},
               "event": {"name": "VARCHAR", "openDate": "VARCHAR"},
               "runners": [{"selectionId": "VARCHAR", "runnerName": "VARCHAR"}]
           }]}').result AS result
    FROM catalogue_responses
), items AS (
    SELECT *, unnest(result) AS e, generate_subscripts(result, 1) AS place,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z' AS time_form
    FROM replies
)
SELECT fetched_at, e.marketId AS market_id, e.marketName AS market_name,
       e.marketStartTime AS market_start_time, e.totalMatched AS total_matched,
       coalesce(e.marketType = 'MATCH_ODDS', true) AS is_match_odds, e.inPlay AS in_play,
       e.competition.name AS competition_name,
       e.eventType.id AS eventtype_id, e.eventType.name AS eventtype_name,
       e.event.name AS event_name, e.event.openDate AS open_date, e.runners AS runners,
       CASE WHEN regexp_full_match(market_start_time, time_form)
            THEN try_cast(market_start_time AS TIMESTAMP) END AS starts_at,
       CASE WHEN regexp_full_match(open_date, time_form)
            THEN floor(epoch(try_cast(open_date AS TIMESTAMP)))::BIGINT END AS opendate,
       row_number() OVER (
           PARTITION BY e.marketId
           ORDER BY fetched_at DESC, e.totalMatched DESC NULLS LAST, response_id DESC, place DESC
       ) AS age
FROM items
WHERE e.marketId IS NOT NULL
