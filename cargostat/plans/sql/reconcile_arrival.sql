WITH corr AS (
  SELECT delivery_id, arrival_ts AS fix_arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_ts DESC, fix_id DESC) AS rn
    FROM arrival_fixes WHERE arrival_ts IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.fulfilment_line_id,
       coalesce(c.fix_arrival_ts, least(l.arrival_web_ts, l.arrival_edi_ts)) AS arrival_ts,
       CASE WHEN c.fix_arrival_ts IS NOT NULL THEN 'FIX'
            WHEN l.arrival_web_ts IS NOT NULL AND (l.arrival_edi_ts IS NULL OR l.arrival_web_ts <= l.arrival_edi_ts) THEN 'WEB'
            WHEN l.arrival_edi_ts IS NOT NULL THEN 'EDI' END AS arrival_source
FROM order_lines l LEFT JOIN corr c ON l.delivery_id = c.delivery_id
