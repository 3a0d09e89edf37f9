SELECT fulfilment_line_id,
       coalesce(ordered_qty, 0) * CAST(unit_cost AS DOUBLE) AS cost_amount,
       coalesce(ordered_qty, 0) * CAST(selling_price AS DOUBLE) AS net_amount,
       coalesce(ordered_qty, 0) * CAST(list_price AS DOUBLE) AS list_amount,
       coalesce(ordered_qty, 0) * CAST(list_price - selling_price AS DOUBLE) AS discount_amount,
       coalesce(cancelled_qty, 0) * CAST(selling_price AS DOUBLE) AS cancelled_amount
FROM order_lines
