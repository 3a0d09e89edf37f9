WITH entry AS (
  SELECT * FROM order_records WHERE record_type IN ('TRADING_PARTNER', 'UPDATE_FIELDS')
  QUALIFY row_number() OVER (PARTITION BY record_type, fulfilment_line_id,
                             CASE WHEN fulfilment_line_id IS NULL THEN header_id END ORDER BY record_id DESC) = 1
)
SELECT l.fulfilment_line_id, o.text_1 AS order_partner, o.text_2 AS order_department, o.text_3 AS order_document,
       p.text_1 AS line_partner, p.text_2 AS line_department, p.text_3 AS line_document,
       u.text_1 AS return_reason, u.text_2 AS return_approved, u.text_3 AS return_remark
FROM order_lines l
LEFT JOIN entry o ON o.record_type = 'TRADING_PARTNER' AND o.fulfilment_line_id IS NULL AND o.header_id = l.header_id
LEFT JOIN entry p ON p.record_type = 'TRADING_PARTNER' AND p.fulfilment_line_id = l.fulfilment_line_id
LEFT JOIN entry u ON u.record_type = 'UPDATE_FIELDS' AND u.fulfilment_line_id = l.fulfilment_line_id
