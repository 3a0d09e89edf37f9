WITH base AS (
  SELECT s.*, sl.shipment_line_id, sl.stop_number, sl.package_qty, sl.shipped_qty AS line_shipped_qty,
         sl.to_bottle, sl.to_case, sl.to_pack24, sl.to_pallet,
         coalesce(sl.pickup_appt_ts, s.pickup_appt_ts) AS eff_pickup_appt_ts,
         coalesce(sl.delivery_appt_ts, s.delivery_appt_ts) AS eff_delivery_appt_ts,
         t.total_qty, t.line_count,
         CASE WHEN t.total_qty = 0 THEN 1.0 / nullif(t.line_count, 0)
              WHEN t.total_qty IS NULL THEN 1.0
              ELSE sl.package_qty / nullif(t.total_qty, 0) END AS share
  FROM shipments s
  LEFT JOIN shipment_lines sl ON sl.shipment_id = s.shipment_id
  LEFT JOIN (SELECT shipment_id, sum(package_qty) AS total_qty, count(*) AS line_count
             FROM shipment_lines GROUP BY shipment_id) t ON t.shipment_id = s.shipment_id
)
SELECT shipment_id, shipment_line_id, delivery_id, order_number, stop_number, package_qty,
       line_shipped_qty AS shipped_qty, eff_pickup_appt_ts AS pickup_appt_ts, eff_delivery_appt_ts AS delivery_appt_ts
FROM base
