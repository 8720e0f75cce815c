-- needs: parsed_lines
WITH periods AS (
    SELECT epoch_us(received_at) // 30000000 * 30 AS period_start, count(*) AS lines,
           count(*) FILTER (NOT readable) AS malformed, count(mc) AS messages,
           max(pt) FILTER (mc IS NOT NULL) AS latest_pt
    FROM parsed_lines
    GROUP BY period_start
)
SELECT *, latest_pt IS NOT NULL AND (latest_pt <= max(latest_pt) OVER earlier) IS NOT TRUE AS fresh
FROM periods
WINDOW earlier AS (ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
