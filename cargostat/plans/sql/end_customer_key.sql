SELECT l.fulfilment_line_id,
       coalesce(CASE WHEN regexp_matches(trim(substr(p.end_customer_code, 6)), '^[+-]?[0-9]+$')
                     THEN CAST(trim(substr(p.end_customer_code, 6)) AS BIGINT) END, -1) AS end_customer_key
FROM order_lines l LEFT JOIN products p ON l.item_code = p.item_code
