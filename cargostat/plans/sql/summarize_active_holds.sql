WITH active AS (
  SELECT * FROM order_holds
  WHERE (hold_start_ts IS NULL OR hold_start_ts <= TIMESTAMP '2025-12-31 00:00:00')
    AND (hold_end_ts IS NULL OR hold_end_ts >= TIMESTAMP '2025-12-31 00:00:00')
)
SELECT l.fulfilment_line_id, count(*) AS active_holds, max(a.updated_ts) AS last_hold_update_ts
FROM order_lines l JOIN active a
  ON a.header_id = l.header_id AND (a.fulfilment_line_id IS NULL OR a.fulfilment_line_id = l.fulfilment_line_id)
GROUP BY l.fulfilment_line_id
