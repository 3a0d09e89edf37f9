SELECT shipment_id, sum(package_qty) AS total_qty, count(*) AS line_count FROM shipment_lines GROUP BY shipment_id
