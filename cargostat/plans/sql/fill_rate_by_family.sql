SELECT p.family, date_trunc('month', l.request_ts)::DATE AS month,
       sum(l.ordered_qty) AS ordered, sum(l.shipped_qty) AS shipped,
       CASE WHEN sum(l.ordered_qty) <> 0 THEN sum(l.shipped_qty) / sum(l.ordered_qty) END AS fill_rate
FROM order_lines l LEFT JOIN products p ON l.item_code = p.item_code
WHERE l.line_status IS NULL OR upper(trim(l.line_status)) NOT IN ('CANCELLED', 'CANCELED')
GROUP BY 1, 2
