WITH x AS (
  SELECT l.*, s.customer_name,
         CASE WHEN l.early_delivery_ts IS NOT NULL AND l.late_delivery_ts IS NOT NULL
                   AND l.early_delivery_ts <> l.late_delivery_ts THEN l.late_delivery_ts END AS window_end_ts,
         CASE WHEN s.buffer_minutes_text IS NULL OR s.buffer_minutes_text IN ('-', 'Unspecified') THEN 60
              WHEN regexp_matches(trim(s.buffer_minutes_text), '^[+-]?[0-9]+$')
                THEN CAST(trim(s.buffer_minutes_text) AS INTEGER) END AS buffer_minutes
  FROM order_lines l LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
)
SELECT fulfilment_line_id,
       CASE WHEN (coalesce(upper(trim(load_type)) = 'CUSTOMER PICKUP', false)
             OR coalesce(upper(trim(carrier_name)) IN ('REDTAIL EXPRESS'), false)
             OR coalesce(upper(trim(carrier_name)) = 'LAKESIDE CARRIERS'
                         AND starts_with(upper(trim(customer_name)), 'ALDER'), false)) THEN request_ts
            WHEN window_end_ts IS NOT NULL AND (delivery_appt_ts IS NULL OR window_end_ts > delivery_appt_ts)
              THEN window_end_ts
            WHEN delivery_appt_ts IS NOT NULL THEN delivery_appt_ts + to_minutes(coalesce(buffer_minutes, 60))
       END AS deadline_ts
FROM x
