-- needs: feed_messages
WITH images AS (
    SELECT * FROM feed_messages QUALIFY line_id = min(line_id) OVER (PARTITION BY capture_id)
), changes AS (
    SELECT * FROM feed_messages
    WINDOW copies AS (PARTITION BY initial_clk, clk, pt, mc)
    QUALIFY line_id = min(line_id) OVER copies
        AND NOT bool_or(line_id IN (SELECT line_id FROM images)) OVER copies
)
SELECT log_name, line_id, capture_id, initial_clk, clk, pt, len(mc)::INTEGER AS markets
FROM (SELECT 'image' AS log_name, * FROM images UNION ALL SELECT 'change', * FROM changes)
