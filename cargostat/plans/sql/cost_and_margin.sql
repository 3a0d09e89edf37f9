WITH x AS (
  SELECT l.fulfilment_line_id, h.rate,
         (coalesce(l.item_type = 'SERVICE', false) OR coalesce(l.shippable_flag = 'Y', false)) AS qualifies,
         CAST(l.unit_cost AS DOUBLE) * l.ordered_qty AS line_cost,
         coalesce(l.ordered_qty, 0) * CAST(l.selling_price AS DOUBLE) AS net_amount
  FROM order_lines l LEFT JOIN order_headers h ON l.header_id = h.header_id
)
SELECT fulfilment_line_id,
       CASE WHEN qualifies THEN line_cost END AS line_cost,
       CASE WHEN qualifies THEN net_amount - line_cost END AS margin,
       CASE WHEN qualifies THEN (net_amount - line_cost) * rate END AS margin_usd
FROM x
