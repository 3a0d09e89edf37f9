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
), per AS (
  SELECT shipment_id,
         sum(CAST(planned_cost AS DOUBLE) * share) AS allocated_planned_cost,
         sum(CAST(CASE WHEN invoice_total > 0 THEN invoiced_total_spend ELSE estimated_total_spend END AS DOUBLE) * share)
           AS allocated_spend,
         max(CAST(planned_cost AS DOUBLE)) AS planned,
         max(CAST(CASE WHEN invoice_total > 0 THEN invoiced_total_spend ELSE estimated_total_spend END AS DOUBLE)) AS basis
  FROM base GROUP BY shipment_id
)
SELECT shipment_id, allocated_planned_cost, allocated_planned_cost - planned AS planned_gap, allocated_spend,
       allocated_spend - basis AS spend_gap,
       CASE WHEN coalesce(abs(allocated_planned_cost - planned) <= abs(planned) * 1e-6, false)
             AND coalesce(abs(allocated_spend - basis) <= abs(basis) * 1e-6, false) THEN 'Y' ELSE 'N' END AS balanced_flag
FROM per
