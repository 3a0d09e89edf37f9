SELECT site_code,
       CASE WHEN buffer_minutes_text IS NULL OR buffer_minutes_text IN ('-', 'Unspecified') THEN 60
            WHEN regexp_matches(trim(buffer_minutes_text), '^[+-]?[0-9]+$') THEN CAST(trim(buffer_minutes_text) AS INTEGER)
       END AS buffer_minutes,
       CASE WHEN lead_days_text IS NULL THEN 60
            WHEN lead_days_text IN ('-', 'Unspecified') THEN 7
            WHEN regexp_matches(trim(lead_days_text), '^[+-]?[0-9]+$') THEN CAST(trim(lead_days_text) AS INTEGER)
       END AS contract_lead_days
FROM customer_sites
