SELECT l.fulfilment_line_id,
       CASE WHEN l.ship_to_site IS NULL AND h.bill_to_site IS NULL THEN -2
            ELSE coalesce(s.site_sk, b.site_sk, -1) END AS destination_sk,
       CASE WHEN l.ship_to_site IS NULL AND h.bill_to_site IS NULL THEN NULL
            WHEN s.site_sk IS NOT NULL THEN 'SHIP_TO'
            WHEN b.site_sk IS NOT NULL THEN 'BILL_TO' END AS destination_source
FROM order_lines l
LEFT JOIN order_headers h ON l.header_id = h.header_id
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
LEFT JOIN customer_sites b ON h.bill_to_site = b.site_code
