WITH corr AS (
  SELECT delivery_id, arrival_ts AS fix_arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_ts DESC, fix_id DESC) AS rn
    FROM arrival_fixes WHERE arrival_ts IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.fulfilment_line_id,
       CASE WHEN coalesce(starts_with(upper(trim(s.customer_name)), 'KESTREL'), false)
              THEN coalesce(l.pickup_appt_ts, l.ship_confirm_ts, l.feed_ship_ts)
            WHEN (coalesce(upper(trim(l.load_type)) = 'CUSTOMER PICKUP', false)
             OR coalesce(upper(trim(l.carrier_name)) IN ('REDTAIL EXPRESS'), false)
             OR coalesce(upper(trim(l.carrier_name)) = 'LAKESIDE CARRIERS'
                         AND starts_with(upper(trim(s.customer_name)), 'ALDER'), false)) THEN least(l.pickup_appt_ts, l.ship_confirm_ts, l.feed_ship_ts)
            ELSE least(coalesce(c.fix_arrival_ts, least(l.arrival_web_ts, l.arrival_edi_ts)), l.ship_confirm_ts,
                       l.feed_ship_ts) END AS delivered_ts
FROM order_lines l
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
LEFT JOIN corr c ON l.delivery_id = c.delivery_id
