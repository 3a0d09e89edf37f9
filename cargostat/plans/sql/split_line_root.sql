WITH RECURSIVE walk(start_id, cur, link, depth, path, status) AS (
  SELECT fulfilment_line_id, fulfilment_line_id, root_line_id, 0, [fulfilment_line_id], CAST(NULL AS VARCHAR)
  FROM order_lines
  UNION ALL
  SELECT w.start_id,
         CASE WHEN n.fulfilment_line_id IS NOT NULL AND NOT list_contains(w.path, n.fulfilment_line_id) THEN n.fulfilment_line_id ELSE w.cur END,
         CASE WHEN n.fulfilment_line_id IS NOT NULL AND NOT list_contains(w.path, n.fulfilment_line_id) THEN n.root_line_id ELSE w.link END,
         w.depth + CASE WHEN n.fulfilment_line_id IS NOT NULL AND NOT list_contains(w.path, n.fulfilment_line_id) THEN 1 ELSE 0 END,
         CASE WHEN n.fulfilment_line_id IS NOT NULL THEN list_append(w.path, n.fulfilment_line_id) ELSE w.path END,
         CASE WHEN w.link IS NULL THEN 'END'
              WHEN n.fulfilment_line_id IS NULL THEN 'MISSING'
              WHEN list_contains(w.path, n.fulfilment_line_id) THEN 'CYCLE' END
  FROM walk w LEFT JOIN order_lines n ON n.fulfilment_line_id = w.link
  WHERE w.status IS NULL
)
SELECT start_id AS fulfilment_line_id, cur AS top_line_id, CAST(depth AS INTEGER) AS hops,
       CASE WHEN status IN ('MISSING', 'CYCLE') THEN 'Y' ELSE 'N' END AS broken_flag
FROM walk WHERE status IS NOT NULL
