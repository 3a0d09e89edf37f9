WITH x AS (
  SELECT fulfilment_line_id, coalesce(root_line_id, fulfilment_line_id) AS root_id,
         coalesce(ordered_qty, 0) * CAST(selling_price AS DOUBLE) AS net_amount,
         coalesce(ordered_qty, 0) * CAST(list_price AS DOUBLE) AS list_amount
  FROM order_lines
)
SELECT fulfilment_line_id, root_id,
       CASE WHEN root_id = fulfilment_line_id THEN 'Y' ELSE 'N' END AS root_flag,
       CASE WHEN root_id = fulfilment_line_id THEN net_amount END AS root_net_amount,
       CASE WHEN root_id = fulfilment_line_id THEN list_amount END AS root_list_amount,
       CASE WHEN root_id = fulfilment_line_id THEN list_amount - net_amount END AS root_discount_amount
FROM x
