SELECT l.fulfilment_line_id,
       CASE WHEN h.order_type IN ('TRANSFER', 'EXPORT_TRANSFER') THEN 'INTERNAL' ELSE 'EXTERNAL' END AS order_class,
       CASE WHEN h.order_type IN ('TRANSFER', 'EXPORT_TRANSFER') THEN 'SELF_SHIP' ELSE 'DROP_SHIP' END AS ship_method,
       l.line_category || '~' || h.order_type || '~' || l.transport_mode AS type_key,
       CASE WHEN l.line_category = 'RETURN' THEN l.order_number END AS return_number
FROM order_lines l LEFT JOIN order_headers h ON l.header_id = h.header_id
