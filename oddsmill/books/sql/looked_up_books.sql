-- Every book of every readable reply. A market's newest book has age 1.
WITH replies AS (
    SELECT response_id, fetched_at,
           from_json(CASE WHEN json_valid(body) THEN body END, '{"result": [{
               "marketId": "VARCHAR", "totalMatched": "DOUBLE",
               "runners": [{"selectionId": "VARCHAR", "status": "VARCHAR", "ex": {
                   "availableToBack": [{"price": "DOUBLE", "size": "DOUBLE"}],
                   "availableToLay": [{"price": "DOUBLE", "size": "DOUBLE"}]}}]
           }]}').result AS result
    FROM book_responses
)
SELECT response_id, fetched_at, (place - 1)::INTEGER AS book_pos, book.marketId AS market_id,
       book.totalMatched AS total_matched, book.runners AS runners,
       row_number() OVER (
           PARTITION BY book.marketId
           ORDER BY fetched_at DESC, book.totalMatched DESC NULLS LAST, response_id DESC, place DESC
       ) AS age
FROM (SELECT *, unnest(result) AS book, generate_subscripts(result, 1) AS place FROM replies)
WHERE book.marketId IS NOT NULL
