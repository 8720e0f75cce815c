-- Every captured line with its message fields, which are null unless it is readable.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS json
    FROM feed_lines
), parsed AS (
    SELECT *, from_json(json, '{
        "initialClk": "VARCHAR", "clk": "VARCHAR", "pt": "BIGINT",
        "mc": [{"id": "VARCHAR",
                "rc": [{"id": "VARCHAR", "batb": [["DOUBLE"]], "batl": [["DOUBLE"]]}]}]
    }') AS doc
    FROM documents
)
SELECT line_id, capture_id, received_at, body, json, json IS NOT NULL AS readable,
       doc.initialClk AS initial_clk, doc.clk AS clk, doc.pt AS pt, doc.mc AS mc,
       coalesce(doc.initialClk, doc.clk) AS token
FROM parsed
