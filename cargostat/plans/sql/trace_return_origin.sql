SELECT r.fulfilment_line_id, o.fulfilment_line_id AS original_line_id, o.line_number AS original_line_number,
       o.order_number AS original_order_number
FROM order_lines r LEFT JOIN order_lines o ON r.reference_line_id = o.fulfilment_line_id
WHERE r.line_category = 'RETURN'
