SELECT l.fulfilment_line_id,
       timezone('America/Los_Angeles', timezone('UTC', l.ship_confirm_ts)) AS ship_home_ts,
       CASE WHEN (p.time_zone IS NOT NULL AND length(p.time_zone) > 1 AND p.time_zone NOT IN ('Unspecified', 'NA', 'UNKNOWN', 'NULL')) THEN timezone(p.time_zone, timezone('UTC', l.ship_confirm_ts))
            ELSE l.ship_confirm_ts END AS ship_plant_ts,
       CASE WHEN (s.time_zone IS NOT NULL AND length(s.time_zone) > 1 AND s.time_zone NOT IN ('Unspecified', 'NA', 'UNKNOWN', 'NULL')) THEN timezone(s.time_zone, timezone('UTC', l.ship_confirm_ts))
            ELSE l.ship_confirm_ts END AS ship_customer_ts
FROM order_lines l
LEFT JOIN plants p ON l.plant_code = p.plant_code
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
