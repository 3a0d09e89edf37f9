SELECT l.fulfilment_line_id,
       CASE WHEN s.direct_store_flag = 'Y' AND s.channel = 'CLUB' THEN 'DSD CLUB'
            WHEN s.direct_store_flag = 'Y' THEN 'DSD NON-CLUB' ELSE 'DC' END AS delivery_class,
       CASE WHEN upper(trim(l.transport_mode)) = 'DROP TRAILER' THEN 'Y' ELSE 'N' END AS drop_flag
FROM order_lines l LEFT JOIN customer_sites s ON l.ship_to_site = s.site_code
