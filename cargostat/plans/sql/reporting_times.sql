WITH corr AS (
  SELECT delivery_id, arrival_ts AS fix_arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_ts DESC, fix_id DESC) AS rn
    FROM arrival_fixes WHERE arrival_ts IS NOT NULL
  ) WHERE rn = 1
), x AS (
  SELECT l.*, s.time_zone AS site_zone,
         coalesce(c.fix_arrival_ts, least(l.arrival_web_ts, l.arrival_edi_ts)) AS arrival_ts
  FROM order_lines l
  LEFT JOIN corr c ON l.delivery_id = c.delivery_id
  LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
)
SELECT fulfilment_line_id,
       CASE WHEN starts_with(order_number, '7') THEN timezone('America/Los_Angeles', timezone('UTC', ship_confirm_ts))
            ELSE ship_confirm_ts END AS report_ship_ts,
       CASE WHEN starts_with(order_number, '7') THEN timezone('America/Los_Angeles', timezone('UTC', arrival_ts))
            ELSE arrival_ts END AS report_arrival_ts,
       CASE WHEN (site_zone IS NOT NULL AND length(site_zone) > 1 AND site_zone NOT IN ('Unspecified', 'NA', 'UNKNOWN', 'NULL')) THEN timezone(site_zone, timezone('UTC', promise_ts))
            ELSE timezone('America/Los_Angeles', timezone('UTC', promise_ts)) END AS report_promise_ts
FROM x
