-- needs: feed_messages
SELECT line_id, capture_id, CASE WHEN initial_clk IS NULL THEN 'change' ELSE 'image' END AS kind,
       token, pt, len(mc)::INTEGER AS markets
FROM feed_messages
