SELECT header_id, record_id AS address_id, text_1 AS address_site, updated_ts AS address_updated_ts
FROM order_records WHERE record_type = 'BILL_TO' AND header_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY header_id ORDER BY updated_ts DESC NULLS LAST, record_id DESC) = 1
