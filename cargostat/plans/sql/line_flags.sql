WITH x AS (
  SELECT l.fulfilment_line_id, l.shippable_flag, l.item_type, l.ordered_qty, h.open_flag,
         (upper(trim(l.line_status)) IN ('CANCELLED', 'CANCELED')
          OR h.cancelled_flag = 'Y') AS cancelled
  FROM order_lines l LEFT JOIN order_headers h ON l.header_id = h.header_id
)
SELECT fulfilment_line_id,
       CASE WHEN NOT cancelled THEN 'Y' ELSE 'N' END AS billing_flag,
       CASE WHEN NOT cancelled AND shippable_flag = 'Y' THEN 'Y' ELSE 'N' END AS shippable_line_flag,
       CASE WHEN open_flag = 'Y' AND NOT cancelled AND ordered_qty > 0 THEN 'Y' ELSE 'N' END AS financial_backlog_flag,
       CASE WHEN open_flag = 'Y' AND NOT cancelled AND ordered_qty > 0 AND shippable_flag = 'Y' THEN 'Y' ELSE 'N' END
         AS operational_backlog_flag,
       CASE WHEN item_type = 'SERVICE' THEN 'Y' ELSE 'N' END AS service_flag
FROM x
