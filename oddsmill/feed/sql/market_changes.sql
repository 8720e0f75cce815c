-- needs: feed_messages
SELECT line_id, token AS image, pt AS timestamp, initial_clk IS NOT NULL AS is_image,
       (place - 1)::INTEGER AS market_pos, market.id AS market_id, market.rc AS rc
FROM (SELECT *, unnest(mc) AS market, generate_subscripts(mc, 1) AS place FROM feed_messages)
