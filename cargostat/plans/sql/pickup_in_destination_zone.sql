SELECT l.fulfilment_line_id,
       CASE WHEN s.country = 'US'
             AND (p.time_zone IS NULL OR p.time_zone NOT IN ('-', 'Unspecified', 'NA', 'UNKNOWN', 'NULL', ''))
             AND (s.time_zone IS NULL OR s.time_zone NOT IN ('-', 'Unspecified', 'NA', 'UNKNOWN', 'NULL', ''))
             AND coalesce(p.time_zone, 'UTC') <> coalesce(s.time_zone, 'UTC')
            THEN timezone(coalesce(s.time_zone, 'UTC'), timezone(coalesce(p.time_zone, 'UTC'), l.pickup_appt_ts))
            ELSE l.pickup_appt_ts END AS pickup_local_ts
FROM order_lines l
LEFT JOIN plants p ON l.plant_code = p.plant_code
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
