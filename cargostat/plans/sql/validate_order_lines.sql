SELECT l.fulfilment_line_id, 'site_missing' AS rule, NULL::VARCHAR AS bad_value FROM order_lines l WHERE l.ship_to_site IS NULL
UNION ALL
SELECT l.fulfilment_line_id, 'site_unknown', l.ship_to_site FROM order_lines l
  WHERE l.ship_to_site IS NOT NULL AND l.ship_to_site NOT IN (SELECT site_code FROM customer_sites)
UNION ALL
SELECT l.fulfilment_line_id, 'item_missing', NULL FROM order_lines l WHERE l.item_code IS NULL
UNION ALL
SELECT l.fulfilment_line_id, 'item_unknown', l.item_code FROM order_lines l
  WHERE l.item_code IS NOT NULL AND l.item_code NOT IN (SELECT item_code FROM products)
UNION ALL
SELECT l.fulfilment_line_id, 'plant_missing', NULL FROM order_lines l WHERE l.plant_code IS NULL
UNION ALL
SELECT l.fulfilment_line_id, 'plant_unknown', l.plant_code FROM order_lines l
  WHERE l.plant_code IS NOT NULL AND l.plant_code NOT IN (SELECT plant_code FROM plants)
