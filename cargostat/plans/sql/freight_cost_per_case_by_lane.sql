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
), r AS (
  SELECT b.ship_from_plant, cs.state AS dest_state, date_trunc('month', b.ship_ts)::DATE AS month,
         CAST(CASE WHEN b.invoice_total > 0 THEN b.invoiced_total_spend ELSE b.estimated_total_spend END AS DOUBLE)
           * b.share AS spend,
         CASE WHEN b.shipment_line_id IS NOT NULL THEN b.package_qty * b.to_case END AS cases
  FROM base b LEFT JOIN customer_sites cs ON b.ship_to_site = cs.site_code
)
SELECT ship_from_plant, dest_state, month, sum(spend) AS spend, sum(cases) AS cases,
       CASE WHEN sum(cases) <> 0 THEN sum(spend) / sum(cases) END AS cost_per_case
FROM r GROUP BY 1, 2, 3
