WITH active AS (
  SELECT * FROM order_holds
  WHERE (hold_start_ts IS NULL OR hold_start_ts <= TIMESTAMP '2025-12-31 00:00:00')
    AND (hold_end_ts IS NULL OR hold_end_ts >= TIMESTAMP '2025-12-31 00:00:00')
), held AS (
  SELECT DISTINCT l.fulfilment_line_id FROM order_lines l JOIN active a
    ON a.header_id = l.header_id AND (a.fulfilment_line_id IS NULL OR a.fulfilment_line_id = l.fulfilment_line_id)
)
SELECT l.fulfilment_line_id,
       CASE WHEN upper(trim(l.line_status)) IN ('CLOSED', 'CANCELLED', 'CANCELED') THEN upper(trim(l.line_status))
            WHEN held.fulfilment_line_id IS NOT NULL THEN 'BLOCKED'
            ELSE l.line_status END AS lifecycle_status,
       CASE WHEN upper(trim(l.line_status)) = 'CLOSED' THEN l.updated_ts END AS closed_ts,
       least(h.created_ts, l.created_ts) AS entered_ts
FROM order_lines l
LEFT JOIN order_headers h ON l.header_id = h.header_id
LEFT JOIN held ON held.fulfilment_line_id = l.fulfilment_line_id
