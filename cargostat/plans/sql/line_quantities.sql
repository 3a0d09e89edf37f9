SELECT fulfilment_line_id,
       ordered_qty AS sales_qty,
       coalesce(ordered_qty, 0) + coalesce(cancelled_qty, 0) AS total_ordered_qty,
       abs(shipped_qty) AS invoiced_qty
FROM order_lines
