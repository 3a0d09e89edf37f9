SELECT l.fulfilment_line_id, l.order_number
FROM order_lines l JOIN order_headers h ON l.header_id = h.header_id
WHERE l.booked_flag = 'Y' AND l.line_category <> 'RETURN' AND h.status <> 'ENTERED'
  AND h.order_type IN ('STANDARD', 'DIRECT_STORE', 'TRANSFER', 'BULK_SHIP', 'EXPORT_STANDARD', 'EXPORT_DIRECT',
                       'EXPORT_TRANSFER')
