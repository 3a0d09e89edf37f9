SELECT l.fulfilment_line_id,
       CASE WHEN l.ship_to_site IS NULL THEN -2 WHEN s.site_sk IS NULL THEN -1 ELSE s.site_sk END AS site_sk,
       CASE WHEN l.item_code IS NULL THEN -2 WHEN p.item_sk IS NULL THEN -1 ELSE p.item_sk END AS item_sk,
       CASE WHEN l.plant_code IS NULL THEN -2 WHEN pl.plant_sk IS NULL THEN -1 ELSE pl.plant_sk END AS plant_sk
FROM order_lines l
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
LEFT JOIN products p ON l.item_code = p.item_code
LEFT JOIN plants pl ON l.plant_code = pl.plant_code
