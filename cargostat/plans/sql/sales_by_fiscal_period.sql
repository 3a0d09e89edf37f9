WITH rate AS (
  SELECT code_1 AS currency, value_date AS day, max_by(amount, value_id) AS rate FROM reference_values
  WHERE value_type = 'FX_RATE' AND code_3 = 'Corporate' AND code_2 = 'USD' AND amount IS NOT NULL GROUP BY ALL
), day AS (
  SELECT value_date AS day, fiscal_year, fiscal_period FROM reference_values
  WHERE value_type = 'CALENDAR_DAY' AND code_1 = 'FISCAL' AND code_2 = 'N'
  QUALIFY row_number() OVER (PARTITION BY value_date ORDER BY value_id) = 1
), line AS (
  SELECT d.fiscal_year, d.fiscal_period, l.line_category = 'RETURN' AS returned,
         CASE WHEN f.ship_to_site = 'S0000042' THEN p.country || '-' || p.state
              WHEN s.country = 'US' THEN 'US-' || s.state ELSE s.country || '-*' END AS territory,
         CASE WHEN trim(h.currency) = 'USD' THEN 1 ELSE r.rate END AS rate,
         coalesce(f.ordered_qty, 0) * CAST(l.selling_price AS DOUBLE) AS net,
         CASE WHEN l.item_type = 'SERVICE' OR f.shippable_flag = 'Y' THEN CAST(l.unit_cost AS DOUBLE) * f.ordered_qty END AS cost
  FROM source_fulfilments f JOIN source_lines l USING (line_id) JOIN order_headers h ON h.header_id = l.header_id
  LEFT JOIN customer_sites s ON s.site_code = f.ship_to_site LEFT JOIN plants p ON p.plant_code = f.plant_code
  LEFT JOIN day d ON d.day = CAST(h.ordered_ts AS DATE)
  LEFT JOIN rate r ON r.currency = trim(h.currency) AND r.day = CAST(h.ordered_ts AS DATE)
  WHERE h.submitted_flag = 'Y' AND upper(trim(f.line_status)) NOT IN ('CANCELLED', 'CANCELED') AND h.cancelled_flag <> 'Y'
)
SELECT fiscal_year, fiscal_period, territory, count(*) AS lines, count(*) FILTER (rate IS NULL) AS unconverted_lines,
       coalesce(sum(net * rate) FILTER (NOT returned), 0) AS sales_usd,
       coalesce(sum(net * rate) FILTER (returned), 0) AS returns_usd,
       coalesce(sum((net - cost) * rate) FILTER (NOT returned), 0) AS sales_margin_usd
FROM line GROUP BY ALL
