WITH RECURSIVE walk(start_id, cur, is_return, link, depth, path, status) AS (
  SELECT fulfilment_line_id, fulfilment_line_id, true, reference_line_id, 0, [fulfilment_line_id], CAST(NULL AS VARCHAR)
  FROM order_lines WHERE line_category = 'RETURN'
  UNION ALL
  SELECT w.start_id,
         CASE WHEN n.fulfilment_line_id IS NOT NULL AND NOT list_contains(w.path, n.fulfilment_line_id) THEN n.fulfilment_line_id ELSE w.cur END,
         coalesce(n.line_category = 'RETURN', w.is_return),
         n.reference_line_id,
         w.depth + CASE WHEN w.is_return AND n.fulfilment_line_id IS NOT NULL THEN 1 ELSE 0 END,
         CASE WHEN n.fulfilment_line_id IS NOT NULL THEN list_append(w.path, n.fulfilment_line_id) ELSE w.path END,
         CASE WHEN NOT w.is_return THEN 'END'
              WHEN n.fulfilment_line_id IS NULL THEN 'BROKEN'
              WHEN list_contains(w.path, n.fulfilment_line_id) THEN 'CYCLE' END
  FROM walk w LEFT JOIN order_lines n ON n.fulfilment_line_id = w.link
  WHERE w.status IS NULL
)
SELECT start_id AS fulfilment_line_id, CASE WHEN status = 'END' THEN cur END AS origin_line_id,
       CAST(depth AS INTEGER) AS depth
FROM walk WHERE status IS NOT NULL
