SELECT fulfilment_line_id, coalesce((
    SELECT min(r.amount) FROM reference_values r, customer_sites s
    WHERE s.site_code = l.ship_to_site AND r.value_type = 'LANE_MILES' AND r.code_1 = l.plant_code AND r.code_2 = s.postcode), 0) AS lane_miles
FROM order_lines l
