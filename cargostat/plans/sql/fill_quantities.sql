SELECT l.fulfilment_line_id,
       l.ordered_qty - l.shipped_qty AS short_cases,
       (l.ordered_qty - l.shipped_qty) * p.to_bottle AS short_bottles,
       (l.ordered_qty - coalesce(l.shipped_qty, 0)) * p.to_pack24 AS short_pack24,
       (l.ordered_qty - l.shipped_qty) * p.to_pallet AS short_pallets,
       CASE WHEN l.ordered_qty IS NOT NULL AND l.shipped_qty IS NOT NULL AND l.ordered_qty = l.shipped_qty
            THEN 'Y' ELSE 'N' END AS in_full_flag,
       CASE WHEN l.feed_shipped_qty > l.ordered_qty THEN l.ordered_qty ELSE l.feed_shipped_qty END AS feed_shipped_capped
FROM order_lines l LEFT JOIN products p ON l.item_code = p.item_code
