SELECT l.fulfilment_line_id,
       coalesce(l.ordered_qty * p.to_bottle, 0) AS ordered_bottles,
       coalesce(l.ordered_qty * p.to_case, 0) AS ordered_cases,
       coalesce(l.ordered_qty * p.to_pack24, 0) AS ordered_pack24,
       coalesce(l.ordered_qty * p.to_pallet, 0) AS ordered_pallets,
       coalesce(l.shipped_qty * p.to_bottle, 0) AS shipped_bottles,
       coalesce(l.shipped_qty * p.to_case, 0) AS shipped_cases,
       coalesce(l.shipped_qty * p.to_pack24, 0) AS shipped_pack24,
       coalesce(l.shipped_qty * p.to_pallet, 0) AS shipped_pallets
FROM order_lines l LEFT JOIN products p ON l.item_code = p.item_code
