SELECT b.fulfilment_line_id,
       b.line_key,
       b.header_id,
       b.order_number,
       b.line_number,
       b.source_id,
       b.line_category,
       b.booked_flag,
       coalesce(p8.line_status, b.line_status) AS line_status,
       b.item_code,
       b.plant_code,
       b.ship_to_site,
       b.uom,
       b.item_type,
       b.shippable_flag,
       b.make_to_order_code,
       b.root_line_id,
       b.reference_line_id,
       coalesce(p2.shipment_id, b.shipment_id) AS shipment_id,
       coalesce(p2.delivery_id, b.delivery_id) AS delivery_id,
       coalesce(p4.carrier_name, p2.carrier_name, b.carrier_name) AS carrier_name,
       coalesce(p4.load_type, p2.load_type, b.load_type) AS load_type,
       b.transport_mode,
       b.freight_terms,
       b.ordered_qty,
       b.cancelled_qty,
       b.shipped_qty,
       coalesce(p6.feed_shipped_qty, p5.feed_shipped_qty, b.feed_shipped_qty) AS feed_shipped_qty,
       b.list_price,
       b.selling_price,
       b.unit_cost,
       b.created_ts,
       b.request_ts,
       b.promise_ts,
       b.pickup_appt_ts,
       coalesce(p2.delivery_appt_ts, b.delivery_appt_ts) AS delivery_appt_ts,
       b.early_delivery_ts,
       b.late_delivery_ts,
       b.arrival_web_ts,
       coalesce(p2.arrival_edi_ts, b.arrival_edi_ts) AS arrival_edi_ts,
       coalesce(p2.ship_confirm_ts, b.ship_confirm_ts) AS ship_confirm_ts,
       coalesce(p6.feed_ship_ts, p5.feed_ship_ts, b.feed_ship_ts) AS feed_ship_ts,
       b.updated_ts,
       b.shipping_note,
       p1.destination_site AS destination_site,
       coalesce(p3.destination_region, p2.destination_region) AS destination_region,
       p4.dock_door AS dock_door,
       coalesce(p7.original_request_ts, b.request_ts) AS original_request_ts,
       coalesce(p7.original_ordered_qty, b.ordered_qty) AS original_ordered_qty,
       p1.run_id AS run_id
FROM order_lines b
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 1) p1 ON p1.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 2) p2 ON p2.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 3) p3 ON p3.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 4) p4 ON p4.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 5) p5 ON p5.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 6) p6 ON p6.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 7) p7 ON p7.line_key = b.line_key
LEFT JOIN (SELECT * FROM line_patches WHERE patch_no = 8) p8 ON p8.line_key = b.line_key
