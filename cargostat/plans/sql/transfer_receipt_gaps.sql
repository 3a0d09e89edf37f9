WITH shipped AS (
  SELECT s.transfer_line_id, arg_min(struct_pack(p := f.plant_code, s := f.ship_to_site), f.fulfilment_line_id) AS origin,
         coalesce(sum(f.shipped_qty), 0) AS shipped_qty, min(f.ship_confirm_ts) AS first_ship_ts
  FROM source_lines s JOIN source_fulfilments f USING (line_id) WHERE s.transfer_line_id IS NOT NULL GROUP BY 1
)
SELECT transfer_line_id, origin.p AS plant_code, origin.s AS ship_to_site, shipped_qty,
       coalesce(r.qty, 0) AS received_qty, shipped_qty - coalesce(r.qty, 0) AS gap_qty, first_ship_ts, r.ts AS last_receipt_ts
FROM shipped LEFT JOIN (SELECT transfer_line_id, sum(received_qty) AS qty, max(received_ts) AS ts
                        FROM order_records WHERE record_type = 'DELIVER' GROUP BY 1) r USING (transfer_line_id)
