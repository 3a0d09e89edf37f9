SELECT transfer_line_id, record_id AS receipt_id, text_1 AS receipt_number, received_ts AS first_receipt_ts
FROM order_records WHERE record_type = 'DELIVER' AND transfer_line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transfer_line_id ORDER BY received_ts NULLS FIRST, record_id) = 1
