WITH rate AS (
  SELECT * FROM reference_values WHERE value_type = 'FX_RATE' AND code_3 = 'Corporate' AND code_2 = 'USD' AND amount IS NOT NULL
)
SELECT header_id,
       coalesce(h.rate, CASE WHEN trim(currency) = 'USD' THEN 1 END,
                (SELECT max_by(amount, value_id) FROM rate r WHERE r.code_1 = trim(h.currency)
                 AND r.valid_from_ts <= h.ordered_ts AND h.ordered_ts < r.valid_to_ts)) AS usd_rate,
       CASE WHEN trim(currency) = 'USD' THEN 1 ELSE
                (SELECT max_by(amount, value_id) FROM rate r WHERE r.code_1 = trim(h.currency)
                 AND r.value_date = CAST(h.ordered_ts AS DATE)) END AS reporting_rate
FROM order_headers h
