SELECT l.fulfilment_line_id,
       CASE WHEN l.ship_to_site IN ('S0000042') THEN p.country || '-' || p.state
            WHEN s.country = 'US' THEN 'US-' || s.state
            ELSE s.country || '-*' END AS territory
FROM order_lines l
LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
LEFT JOIN plants p ON l.plant_code = p.plant_code
