WITH captures AS (
    SELECT capture_id, epoch_us(min(received_at)) // 1000 AS opened,
           epoch_us(max(received_at)) // 1000 AS closed
    FROM feed_lines
    GROUP BY capture_id
)
SELECT max(closed) OVER earlier AS gap_start, opened AS gap_end,
       opened - max(closed) OVER earlier AS gap_ms, capture_id AS next_capture_id
FROM captures
WINDOW earlier AS (ORDER BY opened, capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY gap_ms > 0
