-- needs: parsed_lines
WITH timed AS (
    SELECT *, CASE WHEN mc IS NOT NULL THEN pt END AS published FROM parsed_lines
), ordered AS (
    SELECT *, max(published) OVER (PARTITION BY capture_id ORDER BY line_id) AS latest FROM timed
)
SELECT capture_id,
       count(*) AS lines,
       count(*) FILTER (NOT readable) AS malformed,
       count(*) FILTER (readable AND mc IS NULL) AS control,
       count(*) FILTER (mc IS NOT NULL AND initial_clk IS NOT NULL) AS images,
       count(*) FILTER (mc IS NOT NULL AND initial_clk IS NULL) AS changes,
       min(published) AS first_pt,
       max(published) AS last_pt,
       count(*) FILTER (published < latest) AS out_of_order,
       max(epoch_us(received_at) // 1000 - published) AS max_delay_ms
FROM ordered
GROUP BY capture_id
