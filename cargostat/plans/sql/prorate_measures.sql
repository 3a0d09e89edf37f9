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
       share,
       CAST(distance AS DOUBLE) * share AS alloc_distance,
       CAST(weight AS DOUBLE) * share AS alloc_weight,
       CAST(volume AS DOUBLE) * share AS alloc_volume,
       CAST(planned_cost AS DOUBLE) * share AS alloc_planned_cost,
       CAST(freight_allowance AS DOUBLE) * share AS alloc_freight_allowance,
       CAST(invoiced_line_haul AS DOUBLE) * share AS alloc_invoiced_line_haul,
       CAST(estimated_line_haul AS DOUBLE) * share AS alloc_estimated_line_haul,
       CAST(invoiced_fuel AS DOUBLE) * share AS alloc_invoiced_fuel,
       CAST(estimated_fuel AS DOUBLE) * share AS alloc_estimated_fuel,
       CAST(invoiced_lumper AS DOUBLE) * share AS alloc_invoiced_lumper,
       CAST(estimated_lumper AS DOUBLE) * share AS alloc_estimated_lumper,
       CAST(invoiced_stop_off AS DOUBLE) * share AS alloc_invoiced_stop_off,
       CAST(estimated_stop_off AS DOUBLE) * share AS alloc_estimated_stop_off,
       CAST(invoiced_toll AS DOUBLE) * share AS alloc_invoiced_toll,
       CAST(estimated_toll AS DOUBLE) * share AS alloc_estimated_toll,
       CAST(invoiced_non_accommodating AS DOUBLE) * share AS alloc_invoiced_non_accommodating,
       CAST(estimated_non_accommodating AS DOUBLE) * share AS alloc_estimated_non_accommodating,
       CAST(invoiced_layover AS DOUBLE) * share AS alloc_invoiced_layover,
       CAST(estimated_layover AS DOUBLE) * share AS alloc_estimated_layover,
       CAST(invoiced_redelivery AS DOUBLE) * share AS alloc_invoiced_redelivery,
       CAST(estimated_redelivery AS DOUBLE) * share AS alloc_estimated_redelivery,
       CASE WHEN total_qty IS NOT NULL THEN CAST(invoiced_redirect AS DOUBLE) * share END AS alloc_invoiced_redirect,
       CAST(estimated_redirect AS DOUBLE) * share AS alloc_estimated_redirect,
       CAST(invoiced_return_fee AS DOUBLE) * share AS alloc_invoiced_return_fee,
       CAST(estimated_return_fee AS DOUBLE) * share AS alloc_estimated_return_fee,
       CAST(invoiced_driver_unload AS DOUBLE) * share AS alloc_invoiced_driver_unload,
       CAST(estimated_driver_unload AS DOUBLE) * share AS alloc_estimated_driver_unload,
       CAST(invoiced_detention AS DOUBLE) * share AS alloc_invoiced_detention,
       CAST(estimated_detention AS DOUBLE) * share AS alloc_estimated_detention,
       CAST(invoiced_source_detention AS DOUBLE) * share AS alloc_invoiced_source_detention,
       CAST(estimated_source_detention AS DOUBLE) * share AS alloc_estimated_source_detention,
       CAST(invoiced_destination_detention AS DOUBLE) * share AS alloc_invoiced_destination_detention,
       CAST(estimated_destination_detention AS DOUBLE) * share AS alloc_estimated_destination_detention,
       CAST(invoiced_flat_rate AS DOUBLE) * share AS alloc_invoiced_flat_rate,
       CAST(estimated_flat_rate AS DOUBLE) * share AS alloc_estimated_flat_rate,
       CAST(invoiced_preloading AS DOUBLE) * share AS alloc_invoiced_preloading,
       CAST(estimated_preloading AS DOUBLE) * share AS alloc_estimated_preloading,
       CAST(invoiced_diversion AS DOUBLE) * share AS alloc_invoiced_diversion,
       CAST(estimated_diversion AS DOUBLE) * share AS alloc_estimated_diversion,
       CAST(invoiced_tier_cost AS DOUBLE) * share AS alloc_invoiced_tier_cost,
       CAST(estimated_tier_cost AS DOUBLE) * share AS alloc_estimated_tier_cost,
       CAST(invoiced_other_accessorial AS DOUBLE) * share AS alloc_invoiced_other_accessorial,
       CAST(estimated_other_accessorial AS DOUBLE) * share AS alloc_estimated_other_accessorial,
       CAST(invoiced_all_accessorial AS DOUBLE) * share AS alloc_invoiced_all_accessorial,
       CAST(estimated_all_accessorial AS DOUBLE) * share AS alloc_estimated_all_accessorial,
       CAST(invoiced_other_charges AS DOUBLE) * share AS alloc_invoiced_other_charges,
       CAST(estimated_other_charges AS DOUBLE) * share AS alloc_estimated_other_charges,
       CAST(invoiced_total_spend AS DOUBLE) * share AS alloc_invoiced_total_spend,
       CAST(estimated_total_spend AS DOUBLE) * share AS alloc_estimated_total_spend
FROM base
