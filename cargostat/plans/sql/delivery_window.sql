SELECT fulfilment_line_id,
       CASE WHEN early_delivery_ts IS NOT NULL AND late_delivery_ts IS NOT NULL AND early_delivery_ts <> late_delivery_ts
            THEN early_delivery_ts END AS window_start_ts,
       CASE WHEN early_delivery_ts IS NOT NULL AND late_delivery_ts IS NOT NULL AND early_delivery_ts <> late_delivery_ts
            THEN late_delivery_ts END AS window_end_ts
FROM order_lines
