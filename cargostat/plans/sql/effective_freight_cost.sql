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
SELECT shipment_id, shipment_line_id,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_line_haul ELSE estimated_line_haul END AS DOUBLE) * share AS cost_line_haul,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_fuel ELSE estimated_fuel END AS DOUBLE) * share AS cost_fuel,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_lumper ELSE estimated_lumper END AS DOUBLE) * share AS cost_lumper,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_stop_off ELSE estimated_stop_off END AS DOUBLE) * share AS cost_stop_off,
       CAST(CASE WHEN invoice_total > 0 THEN estimated_toll ELSE estimated_toll END AS DOUBLE) * share AS cost_toll,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_non_accommodating ELSE estimated_non_accommodating END AS DOUBLE) * share AS cost_non_accommodating,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_layover ELSE estimated_layover END AS DOUBLE) * share AS cost_layover,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_redelivery ELSE estimated_redelivery END AS DOUBLE) * share AS cost_redelivery,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_redirect ELSE estimated_redirect END AS DOUBLE) * share AS cost_redirect,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_return_fee ELSE estimated_return_fee END AS DOUBLE) * share AS cost_return_fee,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_driver_unload ELSE estimated_driver_unload END AS DOUBLE) * share AS cost_driver_unload,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_detention ELSE estimated_detention END AS DOUBLE) * share AS cost_detention,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_source_detention ELSE estimated_source_detention END AS DOUBLE) * share AS cost_source_detention,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_destination_detention ELSE estimated_destination_detention END AS DOUBLE) * share AS cost_destination_detention,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_flat_rate ELSE estimated_flat_rate END AS DOUBLE) * share AS cost_flat_rate,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_preloading ELSE estimated_preloading END AS DOUBLE) * share AS cost_preloading,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_diversion ELSE estimated_diversion END AS DOUBLE) * share AS cost_diversion,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_tier_cost ELSE estimated_tier_cost END AS DOUBLE) * share AS cost_tier_cost,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_other_accessorial ELSE estimated_other_accessorial END AS DOUBLE) * share AS cost_other_accessorial,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_all_accessorial ELSE estimated_all_accessorial END AS DOUBLE) * share AS cost_all_accessorial,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_other_charges ELSE estimated_other_charges END AS DOUBLE) * share AS cost_other_charges,
       CAST(CASE WHEN invoice_total > 0 THEN invoiced_total_spend ELSE estimated_total_spend END AS DOUBLE) * share AS cost_total_spend
FROM base
