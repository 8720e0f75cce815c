-- needs: feed_messages
SELECT line_id, capture_id, token, pt, len(mc)::INTEGER AS markets
FROM feed_messages
QUALIFY token IS NULL OR pt IS NULL OR line_id = min(line_id) OVER (PARTITION BY token, pt)
